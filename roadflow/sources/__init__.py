"""Readers and writers for tables and landed files."""
