"""Runnable jobs. Each takes a SparkSession and an input directory and returns its result as a DataFrame.

Jobs that also write files take an ``output_dir``, which defaults to a temporary directory that exists for the
lifetime of the application. The ``*_sql`` modules contain equivalent DuckDB reference queries for the tests.
"""
