"""Helpers for processing a stream in micro-batches."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame

from feedpulse.functions.periods import format_interval
from feedpulse.sources.tables import empty_frame


def for_each_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    folder: str,
    trigger_interval: timedelta | None,
) -> None:
    """Call ``process_batch`` with each micro-batch and its batch ID.

    Runs until the available input is consumed, or indefinitely if ``trigger_interval`` is set.
    After a failure, the same batch is replayed with the same ID.
    """
    trigger = (
        {"processingTime": format_interval(trigger_interval)}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", f"{folder}/checkpoint"
    )
    query = writer.trigger(**trigger).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def empty_batch(stream: DataFrame) -> DataFrame:
    """Return an empty static DataFrame with the stream's schema, for deriving the schemas of its state tables."""
    return empty_frame(stream.sparkSession, dict(stream.dtypes))
