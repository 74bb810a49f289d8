"""Streaming versions of the ingest, sentiment, intent and listing jobs."""
