"""Synthetic trips for load tests, with realistic data errors, duplicates and malformed records."""
