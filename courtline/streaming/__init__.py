"""Structured Streaming jobs for loads that arrive over time."""
