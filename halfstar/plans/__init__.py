"""Ready-to-run jobs.

Each job takes a Spark session and an input folder and returns a DataFrame. Jobs that write tables
also take ``output_dir``, which defaults to a new folder under ``spark.checkpoint.dir``.
Each ``*_sql`` module contains reference DuckDB queries for the corresponding job module. They are
written for clarity rather than speed, and the tests compare job output against them.
"""
