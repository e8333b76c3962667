"""Operators that prepare a text corpus for training language models.

Each module holds one operator as a DataFrame transform; ``queries`` applies
them to the ``documents`` and ``embeddings`` tables with production settings.
Nothing else in the library imports this package.
"""
