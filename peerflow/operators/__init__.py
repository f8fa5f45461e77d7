"""Operators: pure functions from tables (and parameters) to DataFrames."""
