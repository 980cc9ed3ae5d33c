"""Batch jobs and reports.

Each job takes a SparkSession and ``source``, the input table directory, and returns a DataFrame. Jobs that
publish tables also take ``output``, which defaults to a new scratch directory. Each ``*_sql`` module holds
DuckDB reference queries for the matching job module, which the tests use to verify the job results.
"""
