"""Topic ingestion queries: landing, publishing, invalid messages and consumer offsets."""
