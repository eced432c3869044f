"""Operators that prepare a text corpus for training a language model.

The input is a DataFrame with an integer `doc_id` and a string `text`. Ids may be null or
duplicated, and other columns may have any name. Reporting operators return `doc_id` and their
own output columns; filtering operators return the retained rows unchanged.
"""
