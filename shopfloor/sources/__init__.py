"""Data sources for readings and storage for results."""
