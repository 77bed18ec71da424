"""Predefined queries over a directory of the standard tables.

Each query is a function ``(spark, data_dir) -> DataFrame``. Queries that run a streaming job or
maintain a persisted table write to a new directory under ``spark.checkpoint.dir`` and return the
results read from it. Each module has a companion ``*_sql.py`` with equivalent DuckDB SQL,
which the tests use as a reference implementation.
"""
