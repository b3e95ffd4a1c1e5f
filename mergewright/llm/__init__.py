"""Operators that turn a web crawl into training data for language models.

Each operator takes DataFrames and returns a DataFrame. Operators that score or flag rows preserve all input
rows and columns and append result columns, overwriting any input column with the same name.
"""
