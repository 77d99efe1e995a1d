"""Analyses that build on the rankings. Each function takes tables as DataFrames and returns a DataFrame."""
