"""Structured Streaming versions of the ingest, tracking and report jobs."""
