"""Incremental jobs over dump lines as they arrive (Structured Streaming)."""
