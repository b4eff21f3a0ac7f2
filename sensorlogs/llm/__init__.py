"""Preparation of text for language-model training: web archives, deduplication,
quality rules, decontamination, tokenization and packed output.

Each module holds one operator over DataFrames; ``jobs`` applies them to a folder of
tables (``documents``, ``pages``, ``benchmark``). Nothing outside this package uses it.
"""
