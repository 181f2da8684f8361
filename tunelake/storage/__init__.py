"""Storage layer: tables, their catalog names and the shared scratch directory."""
