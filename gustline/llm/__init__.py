"""Operators that turn raw pages and documents into training data for language models.

Nothing else in the library depends on this package. Unless documented otherwise, documents are rows with
an integer ``doc_id`` and a ``text`` column, null text is treated as empty, and words are delimited by
ASCII whitespace.
"""
