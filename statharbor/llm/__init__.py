"""Operators that turn a text corpus into training data for language models.

Nothing else in the library imports this subpackage. `queries` applies each operator to a folder of Parquet tables.
"""
