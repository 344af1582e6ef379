"""Models trained on user behaviour."""
