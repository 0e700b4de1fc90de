"""Batch jobs that build, update and repair the stored layers."""
