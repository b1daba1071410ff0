"""Read-only reports that take DataFrames and return a DataFrame."""
