"""Corpus preprocessing for language-model training: filtering, deduplication, tokenization, packing and search.

Operators take a DataFrame with an integer ``doc_id`` column and a ``text`` column. The rest of the library does not
depend on them.
"""
