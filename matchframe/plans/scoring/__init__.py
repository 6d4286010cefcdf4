"""Batch scoring and evaluation of saved networks."""
