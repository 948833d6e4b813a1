"""Incremental (Structured Streaming) ingestion and refresh."""
