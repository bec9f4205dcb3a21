"""Preparation of text corpora for language-model training: filtering, deduplication and tokenization.

Operators read the columns ``doc_id`` and ``text`` (``page_id``, ``url`` and ``html`` for pages). Other columns
are ignored regardless of name: reports omit them, and the ``drop_*`` filters pass them through unchanged.
Null text is treated as an empty string, and an empty input table produces an empty result.
"""
