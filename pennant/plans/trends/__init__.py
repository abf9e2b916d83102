"""Team and league trends over a season."""
