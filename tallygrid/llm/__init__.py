"""Operators that prepare text corpora for training language models.

Each module implements one operator, and `queries` applies them to the corpus tables. Document operators read the
`doc_id` (bigint) and `text` columns and ignore all others, regardless of name. Each text is processed in full,
so task memory scales with the longest document rather than with corpus size.
"""
