"""Runnable jobs: each reads a folder of tables and returns its result.

Every job takes ``(spark, data_dir)`` where ``data_dir`` holds
``businesses.parquet``, ``reviews.parquet``, ``friendships.parquet`` and
``raw_lines.parquet``.  Jobs that write (reports, loads, file round trips)
put their output under the shared folder named by ``spark.checkpoint.dir``
unless an output folder is passed.
"""
