"""Predefined queries over Parquet tables. Each takes a SparkSession and a data directory.

Queries that can be expressed in SQL are followed by an equivalent DuckDB reference query.
The tests compare the two results.
"""
