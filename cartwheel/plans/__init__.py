"""The reports: each function takes canonical DataFrames and returns a lazy DataFrame."""
