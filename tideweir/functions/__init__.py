"""Column expressions that work on batch and streaming DataFrames in any session time zone."""
