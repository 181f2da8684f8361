"""Models trained on event and catalog data."""
