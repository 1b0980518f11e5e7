"""End-to-end jobs over a directory of Parquet tables, each called as ``job(spark, data_dir)``.

Jobs that write data accept an ``output`` directory, which defaults to a new directory under
``spark.checkpoint.dir``. A job module's companion ``*_sql`` module defines equivalent DuckDB
queries, which the tests use as an independent reference.
"""
