"""Structured Streaming jobs that incrementally update warehouse tables as files land.

Most keep their state in a partitioned table rather than in Spark's state store, so late data is
never dropped. Every micro-batch is idempotent, which together with checkpointing ensures that the
tables end up the same after any restart.
"""
