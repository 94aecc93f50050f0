"""Machine learning models trained on historical results."""
