"""Operators that turn a raw text corpus into training data for language models.

Each takes a DataFrame with an integer ``doc_id`` and a ``text`` column, and handles nulls and duplicates
as described in ``touchline.llm.corpus``. Nothing else in the library depends on this subpackage.
"""
