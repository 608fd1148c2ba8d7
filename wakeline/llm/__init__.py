"""Operators that turn a raw text corpus into training data. Nothing else in the library depends on this package.

Documents are rows with an integer `doc_id` and a `text`. Both may be null or duplicated: each row is treated as a
separate document, and results are joined back on the composite key of id and text hash. Other columns may have any
name, but a column with the same name as a result column is overwritten.
"""
