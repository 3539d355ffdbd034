"""Predefined queries over a directory of Parquet tables, each a function taking ``(spark, tables)``.

``tables`` is the directory containing ``<name>.parquet`` for each table in `tideweir.plans.catalog`. A query
that runs a job gives it a new working directory under ``spark.checkpoint.dir`` and returns the job's stored output.
The ``*_sql`` modules contain equivalent DuckDB SQL queries, which the tests use as a reference.
"""
