"""Shared column expressions for UTC time arithmetic, business rules and event JSON."""
