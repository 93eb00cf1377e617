"""Preparation of text corpora for language-model training.

Every operator takes a DataFrame with a document id and a text column, ignores
all other columns (whatever their names) and returns columns of its own.
"""
