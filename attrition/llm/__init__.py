"""Operators that prepare a document corpus for language-model training.

Each takes a table of documents with the names of its id and text columns;
other columns, whatever their names, do not matter. A null text counts as an
empty one. A row without an id is judged by its text, but cannot be the one that
others are compared with. Empty tables give empty results.
"""
