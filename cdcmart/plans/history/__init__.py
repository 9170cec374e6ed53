"""History layer: every version of each source row, timestamped by the load that introduced it."""
