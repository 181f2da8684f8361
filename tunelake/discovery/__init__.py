"""Music discovery jobs: related artists, similar listeners and similar tracks."""
