"""Maintenance jobs and extracts for the post archive."""
