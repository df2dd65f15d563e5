"""Preparation of text corpora for language-model training.

Each module holds one operator over a DataFrame of any size, with its own
general interface, and a query that applies it to a folder of tables.
Nothing else in the library imports this package.
"""
