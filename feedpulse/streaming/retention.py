"""Streaming job that maintains cohort sizes and next-day retention."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.operators.activity import merge_counts, is_feed_event, is_message_event
from feedpulse.scratch import new_scratch_path
from feedpulse.sources.logs import stream_events
from feedpulse.sources.tables import SnapshotTable
from feedpulse.streaming.batches import for_each_batch, empty_batch
from feedpulse.streaming.tally import Tally, difference

COHORT_SCHEMA = {
    "start_date": "date",
    "new_users": "bigint",
    "returned": "bigint",
    "rate": "double",
}

_FIRST_DATES = ("first_feed_date", "first_message_date")


def stream_new_user_retention(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    files_per_batch: int | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Incrementally update each daily cohort's size and next-day retention, and return the stored table.

    A user's first event in each log assigns them to a cohort, and a late-arriving earlier event reassigns them.
    Each micro-batch subtracts its users' previous contributions to the cohort counts and adds their updated ones.
    """
    folder = folder or new_scratch_path(spark, "retention")
    events = stream_events(spark, data_dir, files_per_batch).select(
        "event_date", "user_id", "log_name"
    )
    user_state = Tally(
        _aggregate_user_activity(empty_batch(events)),
        _merge_user_activity,
        f"{folder}/users",
    )
    cohort_table = SnapshotTable(spark, f"{folder}/table", COHORT_SCHEMA)

    def process_batch(batch_df: DataFrame, batch: int) -> None:
        if str(batch) == cohort_table.last_batch():
            return
        user_state.add(_aggregate_user_activity(batch_df), batch)
        old_activity, new_activity = user_state.revision(batch, ["user_id"])
        deltas = difference(_count(new_activity), _count(old_activity), "start_date")
        counts = merge_counts(
            cohort_table.read().drop("rate").unionByName(deltas), "start_date"
        ).filter("new_users > 0")
        cohort_table.commit(
            counts.withColumn("rate", F.try_divide("returned", "new_users")), str(batch)
        )

    for_each_batch(events, process_batch, folder, every)
    return cohort_table.read()


def _aggregate_user_activity(events: DataFrame) -> DataFrame:
    """Return each user's first event date per log and all the ``dates`` on which they were active."""
    event_date = F.col("event_date")
    first_date_columns = (
        F.when(in_log, event_date).alias(name)
        for in_log, name in zip((is_feed_event(), is_message_event()), _FIRST_DATES)
    )
    return _merge_user_activity(
        events.distinct().select(
            "user_id", *first_date_columns, F.array(event_date).alias("dates")
        )
    )


def _merge_user_activity(parts: DataFrame) -> DataFrame:
    active_dates = F.array_distinct(F.flatten(F.collect_list("dates")))
    return parts.groupBy("user_id").agg(
        *(F.min(name).alias(name) for name in _FIRST_DATES), active_dates.alias("dates")
    )


def _count(user_activity: DataFrame) -> DataFrame:
    start_dates = F.explode(F.array_distinct(F.array_compact(F.array(*_FIRST_DATES))))
    is_retained = F.array_contains("dates", F.date_add("start_date", 1))
    cohort_members = user_activity.select(start_dates.alias("start_date"), "dates")
    return cohort_members.groupBy("start_date").agg(
        F.count("*").alias("new_users"), F.count_if(is_retained).alias("returned")
    )
