"""Normalised tables, with natural keys resolved to surrogate keys."""
