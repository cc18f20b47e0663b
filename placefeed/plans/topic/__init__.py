"""Topic health checks for offsets, consumers and payloads."""
