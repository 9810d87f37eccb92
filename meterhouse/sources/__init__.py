"""Discover, fetch, validate and read the source's daily CSV files."""
