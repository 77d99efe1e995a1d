"""Generic DataFrame operators that take column names and are independent of the retail schema.

All operators remain distributed under heavy key skew.
"""
