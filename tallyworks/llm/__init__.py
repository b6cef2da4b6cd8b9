"""Text corpus preparation for LLM training: identification, deduplication, cleaning, scoring, search and mixing.

Operators take a DataFrame with a ``text`` column, plus ``doc_id`` when documents are compared or sampled. Other
columns are preserved, and output columns overwrite input columns of the same name. ``jobs`` applies each operator
to stored tables. Nothing else in the library depends on this package.
"""
