"""Reports on post volume, timing and author activity."""
