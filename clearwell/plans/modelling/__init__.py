"""Build and test a star schema from the raw table."""
