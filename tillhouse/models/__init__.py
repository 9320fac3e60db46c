"""Warehouse models defined as DataFrame transformations: event tables, staging and marts."""
