"""Exporting, publishing and updating stored tables."""
