"""Structured Streaming jobs that incrementally update published tables.

Each job reads the files that have arrived since its last run, publishes after every micro-batch and
returns the resulting table. Rerunning it with the same ``output`` resumes where it stopped.
"""
