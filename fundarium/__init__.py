"""Load, validate and screen listed-company financial data with Spark."""

__version__ = "0.1.0"
