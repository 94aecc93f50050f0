"""Exploratory queries on the stored results: filters, flattened arrays and unions of extracts."""
