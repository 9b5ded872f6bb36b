"""Operators that prepare a text corpus for training language models. Nothing else in the library imports them.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Operators pass through other input columns and add
their own, overwriting columns of the same name. A *word* is a sequence of characters other than ASCII whitespace.
"""
