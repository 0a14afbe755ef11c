"""Batch jobs. Each takes a SparkSession and the location of its tables, and returns a DataFrame."""
