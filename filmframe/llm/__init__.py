"""Corpus preprocessing for language model training: filtering, deduplication, search and tokenization.

Operators read the ``doc_id`` and ``text`` columns of a documents table. Any other columns, regardless of
name, are ignored by reporting operators and passed through by operators that filter or transform rows.
"""
