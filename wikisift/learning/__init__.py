"""Machine learning models trained on the wiki's own data."""
