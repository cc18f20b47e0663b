"""Loads, audits and summaries of the serving tables."""
