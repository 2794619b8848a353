"""Input table schemas and readers for Parquet, CSV exports and streams."""
