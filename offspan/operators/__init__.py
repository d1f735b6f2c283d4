"""Operators on DataFrames of vectors. Every pass over the rows runs on Spark."""
