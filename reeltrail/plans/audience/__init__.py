"""Queries on visitors, campaigns and plays."""
