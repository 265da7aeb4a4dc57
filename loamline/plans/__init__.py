"""Batch jobs, grouped by area of farm operations.

Jobs read ``<data_dir>/<table>.parquet``. Reports only return a DataFrame. Jobs that persist a
table also accept ``output_dir``; if it is omitted, they write to a new directory under
``spark.checkpoint.dir``.
"""
