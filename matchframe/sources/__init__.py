"""Readers and writers for input tables, feed pages, CSV files and stored tables."""
