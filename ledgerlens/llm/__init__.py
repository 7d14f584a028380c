"""Preparation of training data for language models.

Each module is one operator on a DataFrame of texts, pages, conversations,
vectors or web records. ``queries`` holds the runnable jobs over stored
tables. Nothing else in the library imports this package.
"""
