"""Incremental refresh and change tracking for stored tables."""
