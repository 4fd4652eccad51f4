"""Operators that prepare text corpora for training language models.

Each module implements one DataFrame operator; ``jobs`` applies them to a directory of tables.
Nothing else in the library depends on this package.
"""
