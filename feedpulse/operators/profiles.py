"""Reconstruct user profiles from attributes that are only stored denormalized on events and can change over time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedpulse.functions.measures import action_counts, totals
from feedpulse.operators.activity import is_feed_event, is_message_event
from feedpulse.sources.schemas import ATTRIBUTE_TYPES, PROFILE

_LAST_SEEN_COLUMNS = ("feed_ts", "message_ts")
OBSERVED_PROFILE_SCHEMA = {
    "user_id": "bigint",
    **{name: ATTRIBUTE_TYPES[name] for name in PROFILE},
    **dict.fromkeys(_LAST_SEEN_COLUMNS, "timestamp_ntz"),
}


def aggregate_observations(
    events: DataFrame,
    keys: Sequence[str],
    attributes: Sequence[str],
    *agg_exprs: Column,
) -> DataFrame:
    """Aggregate to one row per key and attribute combination, with the latest ``ts`` and any ``agg_exprs``.

    Selecting the latest row requires a sort. This step uses only hash aggregation and leaves few rows to sort.
    """
    return events.groupBy(*keys, *attributes).agg(F.max("ts").alias("ts"), *agg_exprs)


def get_latest_attributes(
    observations: DataFrame, keys: Sequence[str], attributes: Sequence[str]
) -> DataFrame:
    """Return the ``ts`` and attributes of the latest observation per key, and sum all other columns.

    Ties on ``ts`` are broken by the greatest attribute values (nulls lowest), so the result is deterministic.
    """
    metric_cols = [
        name for name in observations.columns if name not in (*keys, *attributes, "ts")
    ]
    latest = F.max(F.struct("ts", *attributes)).alias("newest")
    return (
        observations.groupBy(*keys)
        .agg(latest, *totals(*metric_cols))
        .select(*keys, "newest.*", *metric_cols)
    )


def aggregate_activity_with_profiles(
    feed: DataFrame, keys: Sequence[str], attributes: Sequence[str]
) -> DataFrame:
    """Count views and likes per key, and attach the attributes of the key's latest feed row."""
    return get_latest_attributes(
        aggregate_observations(feed, keys, attributes, *action_counts()),
        keys,
        attributes,
    ).drop("ts")


def get_observed_profiles(events: DataFrame) -> DataFrame:
    """Return each user's distinct profiles with their last-seen time in each log: ``feed_ts`` and ``message_ts``."""
    ts = F.col("ts")
    return events.groupBy("user_id", *PROFILE).agg(
        F.max(F.when(is_feed_event(), ts)).alias("feed_ts"),
        F.max(F.when(is_message_event(), ts)).alias("message_ts"),
    )


def merge_shown_profiles(parts: DataFrame) -> DataFrame:
    """Merge the rows of several :func:`get_observed_profiles` outputs. Row order and duplicates have no effect."""
    last_seen_exprs = (F.max(name).alias(name) for name in _LAST_SEEN_COLUMNS)
    return parts.groupBy("user_id", *PROFILE).agg(*last_seen_exprs)


def resolve_profiles(shown: DataFrame, *extras: Column) -> DataFrame:
    """Resolve one profile per user from :func:`get_observed_profiles`, appending any aggregates in ``extras``.

    Each attribute comes from the latest feed row, falling back to the latest sent message if null.
    """
    latest_feed, latest_message = (
        f"max(if({ts} IS NULL, NULL, struct({ts}, {', '.join(PROFILE)})))"
        for ts in _LAST_SEEN_COLUMNS
    )
    attributes = (
        F.expr(f"coalesce({latest_feed}.{name}, {latest_message}.{name}) AS {name}")
        for name in PROFILE
    )
    return shown.groupBy("user_id").agg(*attributes, *extras)


def get_current_profiles(events: DataFrame) -> DataFrame:
    """Return the current profile of every user who generated at least one event."""
    return resolve_profiles(get_observed_profiles(events))


def build_user_directory(events: DataFrame) -> DataFrame:
    """List all active users and message recipients with their profile and distinct profile count ``variants``."""
    recipients = (
        events.filter("receiver_id IS NOT NULL")
        .selectExpr("receiver_id AS user_id")
        .distinct()
    )
    all_users = get_observed_profiles(events).unionByName(
        recipients, allowMissingColumns=True
    )
    return resolve_profiles(
        all_users, F.count(F.coalesce(*_LAST_SEEN_COLUMNS)).alias("variants")
    )
