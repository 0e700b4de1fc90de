"""Structured Streaming jobs that incrementally update layers, totals and alerts from a live feed."""
