"""Reports on post content: hashtags, words, languages, links and sentiment."""
