"""DataFrame transformations for purchase data."""
