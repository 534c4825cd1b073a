"""Scheduled jobs that read, transform and write data, and are safe to rerun."""
