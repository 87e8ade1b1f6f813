"""Batch jobs, grouped by subject.

Each module defines a job as a function of DataFrames and paths, followed by an entry point that
takes ``(spark, data_dir)`` and runs it with default settings on a directory of input tables.
The matching ``*_sql`` module provides equivalent DuckDB reference queries for the tests.
"""
