"""Structured Streaming jobs that consume the trip topics and the landing directory."""
