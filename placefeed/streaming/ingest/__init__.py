"""Jobs that ingest landed feed data."""
