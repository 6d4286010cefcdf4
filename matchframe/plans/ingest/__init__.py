"""Ingestion of landed API pages and raw CSV files into flat tables."""
