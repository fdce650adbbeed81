"""Structured Streaming versions of ingest, cleaning, merging, monitoring and search."""
