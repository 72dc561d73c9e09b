"""Models trained on the stored data."""
