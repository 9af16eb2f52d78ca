"""End-to-end jobs, one module per workload.

Each public ``*_job(spark, data_dir, ...)`` function reads the lake's tables by
name from ``data_dir`` and returns a DataFrame; the plain functions beside them
take DataFrames so they can run on any input.
"""
