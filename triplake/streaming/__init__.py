"""Structured Streaming jobs that consume the trip topic."""
