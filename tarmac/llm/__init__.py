"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operation on a DataFrame; ``jobs`` applies them to the
tables of a folder. Nothing else in the library imports this subpackage.
"""
