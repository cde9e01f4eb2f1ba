"""Entry points that run each job on a data directory with the default settings.

Each function takes ``(spark, data_dir)``, where the directory holds the Parquet tables read by
``tillcast.sources.tables``, and returns the job's result. Any output is written to a new
directory under ``spark.checkpoint.dir``; use ``tillcast.plans`` or the CLI to set output
paths and other settings.

The ``*_sql`` modules define equivalent DuckDB queries, which the tests use as a reference.
"""
