"""Structured Streaming: exactly-once ingestion and incrementally updated tables.

Events may arrive a month late and must still be counted, so no query uses a watermark. Results are
independent of arrival order, micro-batch boundaries and restarts.
"""
