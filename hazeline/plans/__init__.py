"""Batch jobs.

Each job takes ``(spark, data_dir)``, reads the input tables in that directory and returns a DataFrame.
Jobs that write tables also take ``root``, the warehouse directory, which defaults to a new
directory under ``spark.checkpoint.dir``.
"""
