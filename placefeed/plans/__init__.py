"""Batch reports and loads, grouped by subject.

Each consists of a transformation that takes DataFrames and parameters, and a `(spark, data_dir)`
entry point that runs it on the tables in a data directory with default parameters.
"""
