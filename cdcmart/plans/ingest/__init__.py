"""Ingestion of downloaded files into source tables: landing, listing, loading and CSV export."""
