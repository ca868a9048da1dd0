"""Operators that turn a text corpus into training data for language models.

A documents table has a bigint ``doc_id``, a ``text`` column and any number of other columns. Each text is processed
in full by a single task, so task memory scales with the longest text rather than with the corpus size.
"""
