"""Operators that turn crawled pages and documents into training data for language models.

The rest of the library does not depend on this package. The ``jobs`` module runs each operator on a directory of tables.
"""
