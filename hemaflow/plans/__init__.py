"""Report definitions: each function maps input DataFrames to one report DataFrame."""
