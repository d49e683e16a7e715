"""Batch jobs, grouped by subject area.

Each job takes a SparkSession and a source (a directory of Parquet tables or a mapping of names to
tables) and returns a DataFrame. Jobs that write tables also take a `target` directory. Each `*_sql`
module defines equivalent DuckDB queries, and the tests compare the results.
"""
