"""Composite jobs: each takes (SparkSession, base path) and returns a DataFrame."""
