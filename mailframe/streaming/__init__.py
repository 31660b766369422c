"""Structured Streaming jobs: topic source, bronze ingest, silver windows and id de-duplication."""
