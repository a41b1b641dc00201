"""Transformations used to build jobs. Each takes DataFrames and returns a DataFrame."""
