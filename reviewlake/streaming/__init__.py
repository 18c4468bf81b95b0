"""Structured Streaming jobs over the review stream."""
