"""Ready-to-run queries and whole jobs over a folder of catalog tables.

Every query is a function ``(spark, root) -> DataFrame`` where ``root`` holds one Parquet
table per name (``tracks.parquet``, ``albums.parquet``, ...). Queries that store results
write below the shared folder named in ``spark.checkpoint.dir``.

Where a query's result can be stated in SQL, the module holds that SQL as a constant
``<NAME>_SQL`` (DuckDB dialect, tables as views under their names) for tests.
"""
