"""Preparation of training data for language models.

Each module holds one operator with a general ``DataFrame -> DataFrame``
interface and, below it, the job that applies the operator to landed tables
(``documents``, ``pages``, ``embeddings``, ``labels``).
"""
