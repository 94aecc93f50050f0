"""Data quality checks for fetched batches and stored tables."""
