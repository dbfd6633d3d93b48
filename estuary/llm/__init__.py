"""Operators for preparing language-model training text, over tables of documents.

Each module holds one operator (DataFrame in, DataFrame out) and the job that applies it to a
folder of tables. Nothing else in the library imports this package.
"""
