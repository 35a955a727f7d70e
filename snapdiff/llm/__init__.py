"""Preparing text corpora for training language models: cleaning, deduplication, search, mixing and packing.

Each module holds one operator with a general interface; ``queries`` applies
them to the corpus tables ``documents``, ``embeddings`` and ``labels``.
"""
