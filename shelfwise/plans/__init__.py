"""Predefined queries over a directory of the shop's raw tables.

Each query takes ``(spark, data_dir)`` and returns a flat DataFrame. Queries that run a job use
topics and stores in a new scratch directory and return the job's output; to persist that output,
call the job directly. Each ``*_sql`` module holds the DuckDB SQL equivalents of its sibling
module's queries, for use in tests.
"""
