"""Operators that prepare a text corpus for training language models.

Each operator takes a DataFrame with ``doc_id`` and ``text``, reads only its documented columns, and returns
one row per input row unless stated otherwise. Other columns are ignored regardless of their names,
and empty input produces empty output. Nothing else in the library depends on this package.
"""
