"""Report logic as functions from DataFrames to DataFrames."""
