"""Prepare text corpora for language model training: filter, deduplicate, tokenize and pack.

Each operator has its own module, and ``jobs`` applies them to the tables in a data directory.
Nothing else in the library depends on this package.
"""
