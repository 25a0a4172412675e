"""The reporting, refresh and audit jobs, each a function from DataFrames to a DataFrame."""
