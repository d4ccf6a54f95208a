"""Data quality checks for the event logs."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.functions.labels import any_null
from feedpulse.functions.measures import LIKE, VIEW, totals
from feedpulse.functions.periods import SLOT
from feedpulse.operators.activity import is_feed_event
from feedpulse.operators.joins import apply_bloom_filter
from feedpulse.sources.schemas import ATTRIBUTES, PROFILE

_LOG_DATE_KEYS = ["log_name", "event_date"]
_ROW_QUALITY_METRICS = (
    "late_rows",
    "missing_target",
    "missing_profile",
    "unknown_actions",
)
_USER, _TARGET, _DELIVERY = range(3)


def audit_log_quality(events: DataFrame, late_after: timedelta = SLOT) -> DataFrame:
    """Count duplicate, late and incomplete rows, and users with conflicting profiles, per log and date.

    Only candidate duplicates are shuffled as full rows; everything else is pre-aggregated per user.
    """
    is_known_action = F.col("action").isin(VIEW, LIKE).eqNullSafe(True)
    profile_stats = events.groupBy(*_LOG_DATE_KEYS, "user_id", *PROFILE).agg(
        F.count("*").alias("row_count"),
        F.count_if(F.col("loaded_at") > F.col("ts") + F.lit(late_after)).alias(
            "late_rows"
        ),
        F.count_if(F.coalesce("post_id", "receiver_id").isNull()).alias(
            "missing_target"
        ),
        F.count_if(any_null(ATTRIBUTES)).alias("missing_profile"),
        F.count_if(is_feed_event() & ~is_known_action).alias("unknown_actions"),
    )
    sum_exprs = totals("row_count", *_ROW_QUALITY_METRICS)
    user_stats = profile_stats.groupBy(*_LOG_DATE_KEYS, "user_id").agg(
        *sum_exprs, F.count("*").alias("profiles")
    )
    daily_stats = user_stats.groupBy(*_LOG_DATE_KEYS).agg(
        *sum_exprs, F.count_if(F.col("profiles") > 1).alias("conflicted_users")
    )
    results = _with_duplicate_counts(daily_stats, events.drop("loaded_at"))
    return results.select(
        *_LOG_DATE_KEYS,
        "row_count",
        "repeated_rows",
        *_ROW_QUALITY_METRICS,
        "conflicted_users",
    )


def compute_daily_log_stats(events: DataFrame) -> DataFrame:
    """Compute exact counts of rows, distinct rows, users, targets and load dates per log and date."""
    # Compute three distinct counts in one scan. Stacking the values into one column shuffles narrower rows than
    # count_distinct would, and only the few load date rows carry timestamps.
    stacked = events.dropna(subset=_LOG_DATE_KEYS).selectExpr(
        *_LOG_DATE_KEYS,
        f"""stack(3,
            {_USER}, user_id, NULL,
            {_TARGET}, coalesce(post_id, receiver_id), NULL,
            {_DELIVERY}, bigint(unix_date(to_date(loaded_at))), ts) AS (kind, value, ts)""",
    )
    distinct_values = stacked.groupBy(*_LOG_DATE_KEYS, "kind", "value").agg(
        F.count_if(F.col("kind") == _DELIVERY).alias("row_count"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    kind_if_not_null = F.when(F.col("value").isNotNull(), F.col("kind"))
    daily_stats = distinct_values.groupBy(*_LOG_DATE_KEYS).agg(
        F.sum("row_count").alias("row_count"),
        F.count_if(kind_if_not_null == _USER).alias("users"),
        F.count_if(kind_if_not_null == _TARGET).alias("targets"),
        F.count_if(kind_if_not_null == _DELIVERY).alias("deliveries"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    )
    results = _with_duplicate_counts(daily_stats, events)
    row_count_exprs = ["row_count", "row_count - repeated_rows AS distinct_rows"]
    return results.selectExpr(
        *_LOG_DATE_KEYS,
        *row_count_exprs,
        "users",
        "targets",
        "deliveries",
        "first_ts",
        "last_ts",
    )


def _with_duplicate_counts(daily_stats: DataFrame, events: DataFrame) -> DataFrame:
    """Add ``repeated_rows`` per log and date: the event count minus the distinct event count.

    The first pass shuffles only event hashes. Events whose hash may be duplicated are then compared on all columns.
    """
    row_hash = F.xxhash64(*events.columns)
    duplicate_hashes = (
        events.groupBy(row_hash).count().filter("count > 1").drop("count")
    )
    candidate_counts = (
        apply_bloom_filter(events, row_hash, duplicate_hashes)
        .groupBy(*events.columns)
        .count()
    )
    duplicate_counts = candidate_counts.groupBy(*_LOG_DATE_KEYS).agg(
        F.sum(F.col("count") - 1).alias("repeated_rows")
    )
    return daily_stats.join(duplicate_counts, _LOG_DATE_KEYS, "left").fillna(
        0, ["repeated_rows"]
    )
