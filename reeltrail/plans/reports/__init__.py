"""Queries for the activity reports."""
