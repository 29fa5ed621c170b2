"""Operators that prepare documents, pages and conversations for training language models.

Each module holds one operator with its own general interface; ``queries`` applies them
to the tables of a folder. Nothing outside this package imports it.
"""
