"""Batch jobs, grouped by domain.

Each job takes a SparkSession and its input tables and returns a DataFrame. Jobs that write data
also take an ``output`` directory. Each ``*_sql`` module holds DuckDB reference queries for the
matching job module, which the tests use to verify the jobs' results.
"""
