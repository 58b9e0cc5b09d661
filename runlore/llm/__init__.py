"""Operators that turn a raw corpus into training data for language models.

Documents are DataFrames with ``doc_id`` (long) and ``text`` columns. The rest of the package does
not import this subpackage. See ``README.md`` in this directory for usage.
"""
