"""Data sources: Parquet tables and the paginated API."""
