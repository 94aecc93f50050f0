"""Ingestion of fetched pages and record batches into the raw table."""
