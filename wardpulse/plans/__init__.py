"""Predefined queries over a data directory, each a function of ``(spark, data_dir)``.

Queries that write or stream use a new directory under ``spark.checkpoint.dir`` and return the
output read back from it. Each query module has a companion ``_sql`` module with equivalent DuckDB
SQL, which the tests use as the reference implementation.
"""
