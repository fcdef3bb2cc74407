"""The reports: each a function from curated DataFrames to a lazy DataFrame."""
