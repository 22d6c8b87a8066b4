"""Readers for the recipe site's tables and parsers for its text files."""
