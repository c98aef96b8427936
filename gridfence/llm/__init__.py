"""Operators that turn a web-scale text corpus into training data for language models.

*Documents* are any DataFrame with a bigint `doc_id` and a string `text`. Both columns may contain
nulls and duplicates, and each operator's docstring describes how those rows are handled.
The rest of the library doesn't depend on this package.
"""
