"""Operators that turn a text corpus into training data for language models. Nothing else imports this package.

Unless documented otherwise, an operator reads `doc_id` (an integer) and `text` and ignores all other columns,
regardless of name. Null text is treated as empty, null or duplicate `doc_id` values pass through unchanged,
and empty input produces empty output. Documents are never split, so task memory scales with the longest
document rather than the size of the table.
"""
