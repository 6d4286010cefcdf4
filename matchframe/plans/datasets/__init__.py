"""Training tables, splits and batches."""
