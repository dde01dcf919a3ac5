"""Writable catalog tables and their documentation."""
