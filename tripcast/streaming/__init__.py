"""Structured Streaming jobs for the weather feed."""
