"""Operators that prepare a text corpus for training language models.

They read the columns of a ``documents`` table by name (``doc_id``, ``text``, ``lang``, ``source``). Operators that
add columns overwrite input columns of the same name and pass all others through unchanged. Nothing else in the
library imports this package.
"""
