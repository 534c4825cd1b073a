"""Queries for user preferences and movie similarity."""
