"""Reusable DataFrame transformations. None of them mutates its input."""
