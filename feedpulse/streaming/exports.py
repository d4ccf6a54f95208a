"""Streaming ingestion of export files."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from feedpulse.plans.ingest import merge_lines
from feedpulse.scratch import new_scratch_path
from feedpulse.sources.exports import stream_lines
from feedpulse.sources.logs import FEED, Log, log_table
from feedpulse.streaming.batches import for_each_batch


def stream_exports(
    spark: SparkSession,
    inbox: str,
    log: Log = FEED,
    folder: str | None = None,
    files_per_batch: int | None = None,
    every: timedelta | None = None,
    line_end: str | None = None,
) -> DataFrame:
    """Parse text files arriving in ``inbox`` into a deduplicated log table and return the stored events.

    Other jobs can read ``folder`` as a data directory. Invalid lines are written to ``quarantine``.
    Events are deduplicated against the stored rows for their date, so duplicates may arrive arbitrarily late.
    """
    folder = folder or new_scratch_path(spark, "logs")
    lines = stream_lines(spark, inbox, files_per_batch, line_end)
    checkpoint_dir = f"{folder}/{log.name}-stream"
    for_each_batch(
        lines,
        lambda batch_df, batch: merge_lines(batch_df, log, folder, f"stream-{batch}"),
        checkpoint_dir,
        every,
    )
    return log_table(spark, folder, log).read().select(*log.event_schema)
