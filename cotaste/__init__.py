"""Data mining on ratings, baskets and activity streams with Spark DataFrames."""

__version__ = "0.1.0"
