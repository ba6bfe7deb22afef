"""Readers of input tables and stored snapshot files."""
