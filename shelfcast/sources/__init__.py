"""Table definitions and the I/O for reading and publishing them."""
