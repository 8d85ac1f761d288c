"""Models trained on tweets and their manual ratings."""
