"""Structured Streaming ingestion jobs and the downstream reports they keep up to date."""
