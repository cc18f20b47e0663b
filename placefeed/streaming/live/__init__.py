"""Streaming jobs that incrementally update metrics as posts arrive.

Posts may arrive days late or be redelivered at any time. All jobs handle late data and duplicates,
so their results do not depend on arrival order, batch sizes or restarts.
"""
