"""Point-in-time features from player history before each game."""
