"""Monitoring metrics per 15-minute slot, plus outage and late-data checks on the source logs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.functions.labels import segment_label
from feedpulse.functions.measures import action_counts, rounded_ratio, totals
from feedpulse.functions.periods import (
    DAY,
    SLOT,
    floor_to_slot,
    slot_start,
    time_literal,
)
from feedpulse.operators.activity import (
    merge_counts,
    feed_activity,
    is_feed_event,
    is_message_event,
    user_activity,
)
from feedpulse.operators.joins import fill_missing_keys
from feedpulse.operators.sketches import approx_distinct_users
from feedpulse.scratch import materialize

COUNT_COLUMNS = ("users_feed", "views", "likes", "users_messages", "messages")
METRICS = ("users_feed", "views", "likes", "ctr", "users_messages", "messages")
FEED_METRICS = ("users_feed", "views", "likes")


def period() -> Column:
    return slot_start("ts").alias("period")


def filter_lookback_window(
    events: DataFrame, run_time: datetime, lookback: timedelta = DAY
) -> DataFrame:
    """Filter events to the ``lookback`` window that ends at the start of the slot containing ``run_time``."""
    end = floor_to_slot(run_time)
    start_ts = time_literal(end - lookback)
    end_ts = time_literal(end)
    partition_filter = F.col("event_date").between(
        F.to_date(start_ts), F.to_date(end_ts)
    )
    return events.filter(
        partition_filter & (F.col("ts") >= start_ts) & (F.col("ts") < end_ts)
    )


def aggregate_slot_counts(user_slots: DataFrame) -> DataFrame:
    """Compute exact user and event counts per slot. Expects one input row per slot and user."""
    return user_slots.groupBy("period").agg(
        F.count_if(F.col("feed_rows") > 0).alias("users_feed"),
        *totals("views", "likes"),
        F.count_if(F.col("messages") > 0).alias("users_messages"),
        *totals("messages"),
    )


def aggregate_nonempty_slots(events: DataFrame, approximate: bool = False) -> DataFrame:
    """Compute counts for every slot with events in either log.

    With ``approximate``, distinct users are estimated, which avoids shuffling user IDs.
    """
    if not approximate:
        return aggregate_slot_counts(user_activity(events, period()))
    return events.groupBy(period()).agg(
        approx_distinct_users(is_feed_event()).alias("users_feed"),
        *action_counts(),
        approx_distinct_users(is_message_event()).alias("users_messages"),
        F.count_if(is_message_event()).alias("messages"),
    )


def filter_slots_in_both_logs(counts: DataFrame) -> DataFrame:
    return counts.filter("users_feed > 0 AND users_messages > 0")


def with_slot_ctr(counts: DataFrame) -> DataFrame:
    """Add the ``ctr`` column, rounded to three decimals before anomaly detection."""
    keys = [name for name in counts.columns if name not in COUNT_COLUMNS]
    return counts.withColumn(
        "ctr", rounded_ratio(F.col("likes"), F.col("views"), 3)
    ).select(*keys, *METRICS)


def compute_slot_metrics(events: DataFrame, approximate: bool = False) -> DataFrame:
    """Compute all six metrics for every slot with events in both logs."""
    return with_slot_ctr(
        filter_slots_in_both_logs(aggregate_nonempty_slots(events, approximate))
    )


def compute_gap_filled_slots(events: DataFrame) -> DataFrame:
    """Compute all six metrics for every slot of each date with events. Empty slots get zero counts and a null CTR."""
    counts = materialize(aggregate_nonempty_slots(events))
    midnight = F.col("event_date").cast("timestamp_ntz")
    slot_spine = (
        counts.select(F.to_date("period").alias("event_date"))
        .distinct()
        .select(
            F.explode(
                F.sequence(midnight, midnight + F.lit(DAY - SLOT), F.lit(SLOT))
            ).alias("period")
        )
    )
    return with_slot_ctr(fill_missing_keys(counts, slot_spine, COUNT_COLUMNS))


def compute_segment_slot_metrics(
    feed: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """Count feed users, views and likes per slot for every combination of ``attributes`` values."""
    user_slots = feed_activity(
        feed, *(segment_label(name).alias(name) for name in attributes), period()
    )
    return user_slots.groupBy(*attributes, "period").agg(
        F.count("*").alias("users_feed"), *totals("views", "likes")
    )


def aggregate_user_arrivals(events: DataFrame) -> DataFrame:
    """Aggregate activity by event slot, user and ``arrival``, the first slot to close at or after ``loaded_at``."""
    arrival = slot_start(F.col("loaded_at") - F.lit(timedelta(microseconds=1)))
    return user_activity(
        events.withColumn("arrival", arrival), "event_date", period(), "arrival"
    )


def compute_count_increments(arrivals: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`aggregate_user_arrivals` into count increments per slot and ``arrival``."""
    clamped_arrivals = arrivals.withColumn("arrival", F.greatest("arrival", "period"))
    user_increments = (
        clamped_arrivals.groupBy("period", "user_id")
        .agg(
            *(
                F.min(F.when(F.col(name) > 0, F.col("arrival"))).alias(name)
                for name in ("feed_rows", "messages")
            )
        )
        .selectExpr(
            "period",
            "stack(2, feed_rows, 1L, 0L, messages, 0L, 1L) AS (arrival, users_feed, users_messages)",
        )
        .filter("arrival IS NOT NULL")
    )
    event_increments = clamped_arrivals.select(
        "period", "arrival", "views", "likes", "messages"
    )
    return merge_counts(
        user_increments.unionByName(event_increments, allowMissingColumns=True).fillna(
            0
        ),
        "period",
        "arrival",
    )


def compute_slot_close_snapshots(
    increments: DataFrame,
    start: datetime | None,
    end: datetime,
    lookback: timedelta = DAY,
) -> DataFrame:
    """Reconstruct the lookback window's counts as of the close of each ``judged`` slot in ``[start, end)``.

    Each row from :func:`compute_count_increments` is repeated for every slot close at which it was the
    latest version, so the fan-out is bounded by the number of slots in the lookback window.
    """
    expiry = F.least(F.col("period") + F.lit(lookback), time_literal(end))
    arrival_window = Window.partitionBy("period").orderBy("arrival")
    versions = increments.select(
        "period",
        *(F.sum(name).over(arrival_window).alias(name) for name in COUNT_COLUMNS),
        (
            F.greatest("arrival", time_literal(start)) if start else F.col("arrival")
        ).alias("since"),
        F.least(F.lead("arrival").over(arrival_window), expiry).alias("until"),
    )
    snapshot_slots = F.explode(
        F.sequence("since", F.col("until") - F.lit(SLOT), F.lit(SLOT))
    )
    return versions.filter("since < until").select(
        snapshot_slots.alias("judged"), "period", *COUNT_COLUMNS
    )


def detect_outages(events: DataFrame) -> DataFrame:
    """Find runs of consecutive slots with no events, for each scope: ``feed``, ``messages`` or ``both``.

    Gaps are derived from the distance between non-empty slots, so a long outage generates no extra rows.
    """
    nonempty_slots = events.groupBy(period()).agg(
        F.bool_or(is_feed_event()).alias("feed"),
        F.bool_or(is_message_event()).alias("messages"),
        F.lit(True).alias("both"),
    )
    scope_window = Window.partitionBy("scope").orderBy("period")
    start, has_events = F.col("period"), F.col("busy")
    end = start + F.lit(SLOT)
    last_active_end = F.max(F.when(has_events, end)).over(
        scope_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_last_slot = F.lead("period").over(scope_window).isNull()
    gaps = nonempty_slots.unpivot(
        "period", ["feed", "messages", "both"], "scope", "busy"
    ).select(
        "scope",
        F.coalesce(last_active_end, F.first(start).over(scope_window)).alias(
            "gap_start"
        ),
        F.when(has_events, start).when(is_last_slot, end).alias("gap_end"),
    )
    gap_seconds = (F.col("gap_end") - F.col("gap_start")).cast("long")
    return gaps.filter("gap_start < gap_end").withColumn(
        "slots", (gap_seconds / SLOT.total_seconds()).cast("long")
    )


def compute_late_revisions(events: DataFrame) -> DataFrame:
    """Compare each log's row and user counts at slot close with the current counts, which include late data."""
    is_on_time = F.col("loaded_at") <= F.col("period") + F.lit(SLOT)
    return (
        events.select("log_name", period(), "user_id", "loaded_at")
        .groupBy("log_name", "period", "user_id")
        .agg(
            F.count_if(is_on_time).alias("on_time"),
            F.count("*").alias("arrived"),
            F.max("loaded_at").alias("last"),
        )
        .groupBy("log_name", "period")
        .agg(
            F.sum("on_time").alias("rows_at_close"),
            F.count_if(F.col("on_time") > 0).alias("users_at_close"),
            F.sum("arrived").alias("rows_final"),
            F.count("*").alias("users_final"),
            ((F.sum("arrived") - F.sum("on_time")) / F.sum("arrived")).alias(
                "late_share"
            ),
            F.max("last").alias("settled_at"),
        )
    )
