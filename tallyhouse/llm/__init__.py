"""Operators that turn a text corpus into training data for language models.

Operators read `doc_id` (an integer) and `text` from a DataFrame of documents. Unless documented
otherwise, null text is treated as empty, ids may be null or duplicated, and empty input produces
empty output. Other columns are never read. When an operator returns its input rows, they pass
through unchanged, except that an output column overwrites any input column of the same name.
"""
