"""Reusable DataFrame operators: take DataFrames and column names, return DataFrames."""
