"""Structured Streaming over file sources, with idempotent sinks."""
