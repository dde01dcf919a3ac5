"""Data quality checks and analyses, written as functions that take and return DataFrames."""
