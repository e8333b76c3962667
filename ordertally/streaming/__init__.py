"""Structured Streaming jobs over the order topics, access logs and text lines."""
