"""Models trained on the standings history and validation log. Training saves a model, and scoring loads it."""
