"""The end-to-end refresh pipeline, including stage run conditions and failure recovery."""
