"""Churn analytics on Spark: profile, clean, encode, train, evaluate and score
customer tables with DataFrames, Spark ML and Structured Streaming."""

__version__ = "0.1.0"
