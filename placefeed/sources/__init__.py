"""Input sources for posts: stored tables, raw text files and message topics."""
