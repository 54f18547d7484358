"""Built-in jobs that also serve as usage examples for the library.

Most take `(spark, sf_dir)`, where `sf_dir` is a directory of Parquet tables holding the source data for a series of
runs, numbered by `batch_no`. Jobs in `databases`, `buckets`, `apis`, `streams` and `polls` take their source instead.
Each job returns its result and writes any tables to a new warehouse under `spark.checkpoint.dir`. The `*_sql` modules
contain equivalent DuckDB queries, which the tests use as reference implementations.
"""
