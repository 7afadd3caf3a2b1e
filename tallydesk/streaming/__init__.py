"""Structured Streaming jobs that incrementally update published tables.

Contacts and ticket updates can arrive days late and must still be counted, so no stream uses a
watermark. Records are deduplicated by ID in Spark's state store. Large tables are change logs to
which each micro-batch appends only its changes, and small tables are updated from those deltas.
"""
