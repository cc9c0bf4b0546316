"""Operators for preparing text corpora: tokens, near-duplicates, leaks, secrets, toxicity and main text.

Each module holds one operator that takes DataFrames and parameters; ``jobs`` has the named queries over
the corpus tables.
"""
