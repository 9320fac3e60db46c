"""Readers for the store's source data: API pages, daily event files and landing tables."""
