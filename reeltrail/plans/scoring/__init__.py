"""Queries for computing and serving preference scores."""
