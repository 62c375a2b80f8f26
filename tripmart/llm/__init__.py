"""Text preprocessing for language model training: filtering, deduplication, scoring, search, mixing and packing.

Operators take a DataFrame with an integer ``doc_id`` column and a ``text`` column. Other columns, regardless of
name, are ignored or passed through unchanged. Nothing else in the library depends on this package.
"""
