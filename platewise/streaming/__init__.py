"""Structured Streaming consumers of the message and request logs.

Events can arrive days late, duplicated or out of order, and none may be lost. A watermark would
drop late data, so consumers do not use one. For additive aggregates, Spark's state store
deduplicates the events. Where a late event can invalidate earlier results, the history is kept in
keyed tables and each micro-batch recomputes only the affected keys. The final tables are the same
regardless of batch boundaries, batch order and restarts.
"""
