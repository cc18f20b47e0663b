"""Consumer jobs that forward, validate or count topic records."""
