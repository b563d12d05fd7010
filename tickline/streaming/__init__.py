"""Structured Streaming versions of ingestion, corrections and analytics."""
