"""Structured Streaming versions of the ingestion, counting and scoring jobs."""
