"""Batch jobs.

Each job is a function that takes ``(spark, data_dir)`` and returns its main table. Jobs that write reports or models
also take ``output_dir``. The ``sql`` folder holds DuckDB reference queries used to test jobs with exact results.
"""
