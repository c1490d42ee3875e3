"""Column-level building blocks: word extraction, strict text parsing and time buckets."""
