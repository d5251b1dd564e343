"""Stored tables that are updated incrementally from a document change feed."""
