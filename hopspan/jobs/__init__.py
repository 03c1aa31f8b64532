"""Built-in jobs over social network tables.

Every job is a function of ``(spark, data_dir)`` that returns a DataFrame. Jobs that write files
also take ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. Each
``*_sql`` module holds DuckDB reference queries that the tests use to verify the matching module.
"""
