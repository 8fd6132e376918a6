"""Batch jobs.

Every job takes a Spark session and a source (a folder of Parquet tables or a database) and returns
a DataFrame. Jobs that write data also take ``out``, the output folder, which defaults to a new
folder under ``spark.checkpoint.dir``.

Each constant ending in ``_SQL`` is an unoptimized DuckDB reference query for the corresponding job.
The tests compare each job's output with its reference query.
"""
