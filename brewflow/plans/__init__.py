"""Predefined pipelines over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

A plan runs a job or an operator against the tables in :mod:`brewflow.sources.dataset`. Job output is written to a
new temporary directory, then read back and returned. Each ``*_sql`` module defines DuckDB reference queries that
independently verify the results of the corresponding plans.
"""
