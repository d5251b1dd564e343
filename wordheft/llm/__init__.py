"""LLM training data preparation: filtering, deduplication, tokenization and sharding.

Nothing else in the library depends on this package. ``queries`` applies each operator to the
tables in a data directory.
"""
