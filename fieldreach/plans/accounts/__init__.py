"""The account table and its enrichment steps. Each step adds columns without adding or removing accounts."""
