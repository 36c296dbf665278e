"""Transformations from DataFrames to DataFrames. None of them runs a job or changes anything."""
