"""File sources: CSV read as text and typed by name, exact line ordinals, Parquet, folder listings."""
