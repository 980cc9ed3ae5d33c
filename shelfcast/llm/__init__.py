"""Text corpus preparation for language model training: filtering, deduplication, scoring and tokenisation.

The rest of the library does not depend on this package. ``jobs`` runs each operator on a directory of input tables.
"""
