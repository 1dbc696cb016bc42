"""Incremental loads and running aggregates over files arriving in a landing folder."""
