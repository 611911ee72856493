"""Operators for preparing language-model training data.

Nothing else in the library imports this subpackage. Every operator takes
DataFrames and plain parameters; `jobs` holds the ready-made jobs over the
`documents`, `pages`, `benchmark` and `embeddings` tables.
"""
