"""Structured Streaming versions of the keyed state jobs.

Every job takes a streaming DataFrame, keeps its state in the query's checkpoint (so a
restarted query resumes without losing or repeating work) and writes to an exactly-once
file sink or a versioned table. ``run_available`` drains all available input and stops.
"""
