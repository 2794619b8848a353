"""Contact log parsing, per-account aggregation and sequence analysis."""
