"""Queries that read a table as a stream and return the latest published result."""
