"""Structured Streaming jobs of the lake."""
