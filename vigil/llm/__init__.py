"""Preparing text for training language models.

Each module holds one operator over DataFrames of documents, pages or URLs.
``jobs`` applies them with production settings to the landed tables.
"""
