"""Structured Streaming jobs for incremental feature updates, ingestion and scoring."""
