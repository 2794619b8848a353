"""Input ingestion: typed loads with quarantine, key audits, and incremental merges."""
