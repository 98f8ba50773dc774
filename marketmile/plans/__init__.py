"""Marketplace batch jobs, organised by domain.

Each job consists of two functions: a transformation that takes DataFrames, and an entry point
named after the job that takes ``(spark, data_dir)`` and applies the transformation to the Parquet
exports in that directory.
"""
