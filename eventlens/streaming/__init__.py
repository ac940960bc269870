"""The streaming pipeline, implemented as checkpointed Structured Streaming queries.

    feed frames -> throttle -> tick topic -> scoring -> scored ticks -> cooldown -> outbox

Per-symbol state is kept in Spark's state store, so a micro-batch looks up only its own keys. Each task reduces its
rows locally before the stateful operator. Late ticks are always processed, and results do not depend on batch
sizes or restarts.
"""
