"""Operators that turn a text corpus into training data for language models.

Each module holds one operator with a general interface over DataFrames, and
beside it the query that applies it to a folder of tables.
"""
