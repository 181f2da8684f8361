"""Data quality checks for messages, events and the star schema."""
