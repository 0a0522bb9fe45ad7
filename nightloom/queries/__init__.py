"""Predefined jobs and reports that run on a directory of raw inputs.

Each is a function that takes ``(spark, data_dir)`` and returns a flat DataFrame. Jobs that write tables
use a new warehouse under ``spark.checkpoint.dir``. Where a result can be expressed in SQL, the
``<NAME>_SQL`` constant next to the function holds the equivalent DuckDB query, and the tests compare the two.
"""
