"""Preparation of text corpora for training language models.

Every module holds one operation on DataFrames of documents, pages, vectors or
conversations; ``jobs`` applies them to the tables of a data folder. Nothing
else in the package imports this subpackage.
"""
