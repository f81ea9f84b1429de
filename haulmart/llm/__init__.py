"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own interface; ``jobs`` applies them to
a folder of Parquet tables.
"""
