"""Readers for the stored tables and their raw source files."""
