"""Structured Streaming jobs.

Lower-level functions start a query on any compatible stream and return it. Entry points with the
signature `(spark, data_dir, job=None)` run such a query over all available data in a table under
`data_dir` and return its output. Rerunning with the same `job` processes only new files.
"""
