"""Operators that prepare a text corpus for training language models.

Documents are DataFrames with an integer ``doc_id`` and a string ``text``. Words are delimited by ASCII whitespace
(space, and tab through carriage return). Nothing else in the library depends on this package.
"""
