"""Operators that turn a raw text corpus into language-model training data.

Each module holds one operator with a general interface (column names and
thresholds are parameters); ``queries`` applies them to the corpus tables.
Nothing else in the library imports this package.
"""
