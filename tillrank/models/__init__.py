"""Lightweight statistical models of stores and items, fitted with distributed aggregations."""
