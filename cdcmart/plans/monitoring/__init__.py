"""Reports on the procedure log."""
