"""Structured Streaming drivers for export ingestion and the version gate."""
