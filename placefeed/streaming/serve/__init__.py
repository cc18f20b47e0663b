"""Jobs that keep the serving tables up to date."""
