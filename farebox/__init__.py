"""farebox: loading and analysing taxi-trip records with Spark DataFrames, SQL and Structured Streaming."""

__version__ = "0.1.0"
