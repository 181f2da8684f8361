"""Table definitions and load jobs for the raw, bronze, silver and gold layers."""
