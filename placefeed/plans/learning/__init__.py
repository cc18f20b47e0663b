"""Machine learning models trained on the post archive."""
