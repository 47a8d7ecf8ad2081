"""Structured Streaming jobs with per-key state."""
