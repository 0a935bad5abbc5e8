"""Structured Streaming jobs for the status feed and incoming files."""
