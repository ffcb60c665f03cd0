"""Operators that prepare documents, pages and vectors as training data for language models.

Each module holds one operator with a general interface; ``jobs`` holds the named jobs over a folder of tables.
Nothing outside this package depends on it.
"""
