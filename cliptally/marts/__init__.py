"""Staging views and marts, each defined as a function that takes DataFrames and returns a DataFrame.

`catalog` declares the dependencies between models, and `jobs` runs them against a directory of raw tables.
"""
