"""Structured Streaming jobs over raw complaint files as they arrive."""
