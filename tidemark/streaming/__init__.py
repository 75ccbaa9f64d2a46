"""Structured Streaming versions of the incremental kinds."""
