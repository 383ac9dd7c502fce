"""Structured Streaming jobs. Each job stores its checkpoint and output tables in one folder.

No job uses a watermark, so late data is never dropped. State is kept in Spark's state store, so each micro-batch
accesses only the keys in its input. Results are written by batch ID, so replaying a micro-batch after a restart is
idempotent.
"""
