"""Models trained on purchase data."""
