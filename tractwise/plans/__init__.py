"""Predefined jobs for the district tables.

Each job takes a SparkSession and a directory of Parquet tables and returns a DataFrame. Jobs that
also write tables or models accept an ``output`` directory, which defaults to a new directory under
``spark.checkpoint.dir``. The ``*_sql`` modules contain equivalent SQL queries, which the tests run
in DuckDB as an independent check.
"""
