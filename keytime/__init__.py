"""Correlate JSON record feeds by key and event time on Spark.

Raw topic records are decoded strictly against declared schemas, rejects are
quarantined, both feeds are keyed by id and joined within an event-time
window, and the matches are published as JSON. The same DataFrame functions
serve batch backfills and Structured Streaming jobs.
"""
