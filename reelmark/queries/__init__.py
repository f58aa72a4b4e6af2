"""Predefined queries over a directory of raw tables. Each takes ``(spark, data_dir)``.

Queries that write tables use a new directory under ``spark.checkpoint.dir``. Queries that can be
expressed in SQL have an equivalent DuckDB statement next to them, and the tests compare the two.
"""
