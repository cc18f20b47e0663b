"""Column expressions for post timestamps, coordinates and text."""
