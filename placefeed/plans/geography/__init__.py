"""Geographic analysis of posts. Small-area statistics describe groups, never a single account."""
