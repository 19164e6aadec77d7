"""Readers and writers for tables, CSV, raw text feeds and vector files."""
