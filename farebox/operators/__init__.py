"""Operators built from DataFrame calls: relational helpers, sketches, graph measures, models."""
