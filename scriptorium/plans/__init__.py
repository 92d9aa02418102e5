"""Whole batch pipelines: the store backfill and the upload ingest."""
