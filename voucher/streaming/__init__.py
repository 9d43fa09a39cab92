"""Structured Streaming versions of the catalogue load and the counters."""
