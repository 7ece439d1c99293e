"""Structured Streaming jobs and the incremental feature update.

Every stream writes through ``foreachBatch`` into a keyed table whose merge
rule is a maximum or minimum (associative, commutative, idempotent).  A
micro-batch replayed after a failure therefore changes nothing, which turns
Spark's at-least-once batch delivery into exactly-once tables, and no row is
ever discarded for arriving late.
"""
