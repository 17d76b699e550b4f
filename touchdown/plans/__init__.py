"""The landing-time workflow composed from the generic operators.

Only this package knows aviation column names.  Each function is lazy:
it takes DataFrames and parameters and returns a DataFrame.
"""
