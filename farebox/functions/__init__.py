"""Column expressions that stay inside Spark: null spellings, typing text by name, NaN handling."""
