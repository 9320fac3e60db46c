"""Ingestion of API pages and event files into the raw layer, and audits of incoming data."""
