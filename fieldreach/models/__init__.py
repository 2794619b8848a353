"""Scoring models for prioritizing work, trained and applied with Spark MLlib."""
