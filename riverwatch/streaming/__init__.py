"""Structured Streaming jobs over arriving observations, with restart-safe keyed sinks."""
