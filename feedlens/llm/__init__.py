"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own interface on DataFrames or columns; ``jobs`` applies
them to the tables of a folder. Nothing else in the package imports this one.
"""
