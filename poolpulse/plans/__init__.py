"""End-to-end jobs. Each topic module defines named queries as functions of `(spark, data_dir)`.

`data_dir` contains the platform's tables as `<table>.parquet`. Queries that write output use shared
scratch storage by default; `jobs` and `poolpulse.streaming` write to a caller-specified directory.

Each topic has a `*_sql` module with DuckDB reference SQL for its exact queries, used by the tests.
"""
