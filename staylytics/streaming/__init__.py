"""Structured Streaming jobs that incrementally update warehouse tables.

These jobs use no watermarks: a booking can change years after it was made, so late data is never dropped.
Each micro-batch is idempotent and committed in a single transaction, so a stream
can be stopped at any time and restarted on the same warehouse.
"""
