"""Batch jobs, grouped by domain.

Functions that take ``(spark, data_dir)`` run a job on the standard tables in that directory. The
matching ``*_sql`` module defines equivalent DuckDB queries, which the tests use as a reference.
"""
