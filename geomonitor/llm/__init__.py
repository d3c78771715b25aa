"""Operators for preparing text corpora and embeddings for language-model training.

Each module holds one operator with its own interface; ``queries`` applies them to the
``documents`` and ``embeddings`` tables of a table root. Nothing outside this subpackage
depends on it.
"""
