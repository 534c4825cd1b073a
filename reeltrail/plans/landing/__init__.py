"""Queries on landed files and logs: validation, schema drift, compaction and typed views."""
