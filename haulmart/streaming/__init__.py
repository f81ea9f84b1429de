"""Structured Streaming versions of ingest, cleaning, marts and warehouse upsert."""
