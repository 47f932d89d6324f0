"""Structured Streaming jobs over arriving extract loads."""
