"""Every job and report with its default settings, exposed as a function of ``(spark, data_dir)``.

``data_dir`` contains the input tables as ``<name>.parquet``. Jobs that write output use a new
directory under ``spark.checkpoint.dir``. Each ``*_sql`` module provides DuckDB SQL reference
queries for the corresponding module, which the tests use to verify its results.
"""
