"""Structured Streaming ingest of landed feed files."""
