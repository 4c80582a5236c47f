"""Structured Streaming ingest of landing files into the warehouse."""
