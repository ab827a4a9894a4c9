"""Readers and writers: Parquet tables, CSV ingestion, upserted tables and the run log."""
