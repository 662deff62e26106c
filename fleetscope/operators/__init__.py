"""The fleet reports, as functions from DataFrames to a DataFrame."""
