"""Shared column expressions for business rules and time arithmetic."""
