"""Structured Streaming jobs between topics, stores and serving tables."""
