"""Structured Streaming jobs: topic stream in, stateful aggregation, versioned keyed sinks out."""
