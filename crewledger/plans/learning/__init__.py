"""Machine learning models trained on the workforce tables."""
