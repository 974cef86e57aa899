"""Predefined jobs that run on a directory of Parquet tables.

Every job takes `(spark, data_dir)` and returns a DataFrame. Jobs that persist data write to a new directory
under `spark.checkpoint.dir`, or to `output` if they accept that parameter.

Each `*_SQL` constant is the DuckDB reference query for the job above it, written against views named after the
tables. The tests compare each job's result with its reference query.
"""
