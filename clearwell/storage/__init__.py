"""Storage for published tables and shared scratch data."""
