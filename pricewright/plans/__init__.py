"""Batch jobs. Each takes a SparkSession and a directory of input tables, and returns a DataFrame.

Jobs that write files take an ``output_dir`` and default to writing under the shared checkpoint
directory. The ``*_sql`` modules hold DuckDB reference queries that tests use to check exact results.
"""
