"""Corpus preprocessing operators for language model training.

Nothing else in the library imports this package, so its extra dependencies stay optional.
"""
