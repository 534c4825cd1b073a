"""Readers and writers: topics, CSV folders, Parquet snapshots and tables, and databases."""
