"""General-purpose DataFrame operators. Those that shuffle are robust to key skew."""
