"""Box score normalization and standardization."""
