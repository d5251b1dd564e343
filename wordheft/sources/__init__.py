"""Readers and writers for tables, folders of text files, stage files and scratch space."""
