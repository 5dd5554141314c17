"""Corpus preparation for language-model training: cleaning, deduplication, mixing, tokens.

Every operator takes a DataFrame of documents (or pages) and returns a DataFrame; the
functions in ``queries`` apply them to whole tables.
"""
