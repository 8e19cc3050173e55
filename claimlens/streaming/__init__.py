"""Structured Streaming versions of the report's aggregates and of file ingest."""
