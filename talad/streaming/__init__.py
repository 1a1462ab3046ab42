"""Structured Streaming jobs over the request log and the leave and booking sheets."""
