"""Data quality queries for the landed logs."""
