"""Constraint checks and data profiling for source and warehouse tables."""
