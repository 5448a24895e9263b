"""Structured Streaming jobs over raw order and review files as they land."""
