"""Operators that turn a table of documents into training data for language models.

Unless documented otherwise, an operator returns its input rows with additional columns. An input column with the
same name as an output column is overwritten; all other columns pass through unchanged, regardless of their names.
"""
