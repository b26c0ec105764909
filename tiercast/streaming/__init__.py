"""Structured Streaming jobs over raw daily exports."""
