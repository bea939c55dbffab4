"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator that takes and returns DataFrames; ``jobs``
binds them to the tables of a folder.
"""
