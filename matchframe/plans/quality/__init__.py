"""Data quality checks and reports."""
