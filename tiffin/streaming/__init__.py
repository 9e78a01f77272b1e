"""Structured Streaming jobs that apply every increment exactly once."""
