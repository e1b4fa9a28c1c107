"""Batch jobs.

Each module defines functions that operate on DataFrames and paths, followed by query entry points of the form
`query(spark, data_dir)`, which run them on a directory containing the tables in `statharbor.sources.tables`.
"""
