"""Named queries over a directory containing the standard tables.

Every query is a function ``(spark, data_dir) -> DataFrame``. Queries that write output use a new
directory under ``spark.checkpoint.dir``. The ``*_sql`` modules contain equivalent DuckDB SQL,
which the tests use as an independent reference implementation.
"""
