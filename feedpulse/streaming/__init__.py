"""Structured Streaming jobs that update tables incrementally as log files arrive.

Each job stores its checkpoint, state tables and output under ``folder``, and resumes when restarted with
the same folder. It stops after processing all available input, unless ``every`` sets a trigger interval
to keep it running. ``files_per_batch`` limits the size of a micro-batch.

These jobs accept arbitrarily late data, which would require unbounded state in Spark's state store. They
store partial aggregates in :mod:`~feedpulse.streaming.tally` tables instead. Each micro-batch looks up only
its own users or posts there and applies the resulting deltas to the totals. The lookup scans the stored rows
without shuffling them, as long as the batch's keys fit within ``spark.feedpulse.broadcastBytes``.

Each ``x_sql`` module provides DuckDB reference queries that the tests use to verify the final results of module ``x``.
"""
