"""Storage layer: Parquet tables that are published together, and the audit log."""
