"""Team records and calendar features from the games table."""
