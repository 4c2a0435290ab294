"""Structured Streaming jobs over adjacency lines and weather observations."""
