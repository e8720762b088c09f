"""Operators that prepare a text corpus for training language models.

They read `doc_id` and `text` (`page_id`, `url` and `html` for web pages) and ignore all other
columns, regardless of name. The `jobs` module runs each operator on a data directory.
"""
