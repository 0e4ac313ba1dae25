"""Readers and writers: tables, catalog, landed payloads, feed adapters, CSV export."""
