"""Output storage: scratch space, atomic publishing and incrementally updated tables."""
