"""Structured Streaming jobs over arriving ladder and professional rows.

Sources are folders of Parquet files that arrive over time. Stateful steps
keep their state in Spark's state store with event-time timeouts, so state is
bounded by a retention period rather than by the history; every micro-batch
writes to a folder named by its batch id, so a batch replayed after a restart
overwrites its own output instead of adding to it.
"""
