"""Structured Streaming jobs over topic folders."""
