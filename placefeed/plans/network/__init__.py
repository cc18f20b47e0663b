"""Analysis of reply and mention networks."""
