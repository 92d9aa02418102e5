"""Structured Streaming forms of the ingest, backfill and ledger updates."""
