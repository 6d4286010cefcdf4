"""Batch lookups of teams, games and players."""
