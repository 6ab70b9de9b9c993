"""Preparation of text corpora for model training.

Each module holds one operator that takes and returns DataFrames; ``jobs``
applies them to the ``documents``, ``embeddings`` and ``pages`` tables of a
folder.  Nothing outside this subpackage imports it.
"""
