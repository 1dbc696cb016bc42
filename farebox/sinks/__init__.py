"""Sinks: catalog tables (create, append, replace), Parquet exports, JDBC."""
