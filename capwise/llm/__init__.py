"""Preparing text for language-model training: cleaning, deduplicating, packing.

Every module holds one operator that takes and returns DataFrames.  Rows are
documents with ``doc_id`` and ``text`` unless a docstring says otherwise; other
columns are allowed and left alone.  ``jobs`` applies the operators to stored
tables.
"""
