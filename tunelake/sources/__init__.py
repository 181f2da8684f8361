"""Readers for all lakehouse data sources: message brokers, Parquet exports and delimited files."""
