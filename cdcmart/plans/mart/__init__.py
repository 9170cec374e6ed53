"""The star schema: four dimensions and the word-count fact table."""
