"""Prepare text and embeddings as training data for language models.

The operators take DataFrames, and `queries` applies each one to a directory of tables. Documents
have `doc_id` and `text` columns. Operators select their input columns first, so extra columns never
cause name collisions. Nothing else in the library depends on this package.
"""
