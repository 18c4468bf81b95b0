"""Operators that prepare text for training language models.

Each module is one operator over plain DataFrames; ``queries`` applies them to
stored tables.  Nothing else in the library imports this subpackage.
"""
