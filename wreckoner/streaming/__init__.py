"""Restartable Structured Streaming versions of loading, scoring and monitoring."""
