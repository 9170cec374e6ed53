"""Readers and writers for input tables, downloads, archives and landing zone CSV files."""
