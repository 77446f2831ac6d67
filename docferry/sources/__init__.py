"""Readers and writers for document tables, relational tables and JSON Lines files."""
