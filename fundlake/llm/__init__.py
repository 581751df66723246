"""Operators that prepare a text corpus for training language models.

They take DataFrames with ``doc_id`` and ``text`` (pages: ``page_id``, ``url``, ``html``). Scoring
functions return the id and their own columns; ``drop_*`` functions filter rows and preserve the
input schema, so input columns cannot collide with intermediate columns.
"""
