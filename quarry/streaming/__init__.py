"""Structured Streaming jobs over the call message topic."""
