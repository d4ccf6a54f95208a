"""The activity cube: six counters per date and per value of OS, gender and age.

The cube is aggregated from user-day facts, so ``users_sent`` and ``users_received`` count
sender-receiver pairs, not distinct users.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedpulse.functions.labels import any_null
from feedpulse.functions.measures import VIEW, sum_if, totals
from feedpulse.operators.joins import Lookup
from feedpulse.operators.profiles import (
    get_current_profiles,
    aggregate_activity_with_profiles,
)
from feedpulse.operators.segments import aggregate_by_segment
from feedpulse.scratch import materialize
from feedpulse.sources.logs import combine_logs
from feedpulse.sources.schemas import COUNTERS, CUBE_KEY, PROFILE

USER_DAY_KEYS = ["user_id", "event_date"]


def feed_user_days(feed: DataFrame) -> DataFrame:
    """Count views and likes per user and date, with the profile from that day's latest row."""
    return aggregate_activity_with_profiles(feed, USER_DAY_KEYS, PROFILE)


def count_messages_by_pair(messages: DataFrame) -> DataFrame:
    """Count messages per date, sender and receiver. Groups with a null receiver are kept with a count of 0."""
    return messages.groupBy("event_date", "user_id", "receiver_id").agg(
        F.count("receiver_id").alias("messages")
    )


def message_user_days(pair_counts: DataFrame) -> DataFrame:
    """Count messages and distinct contacts in each direction per user and date, from :func:`count_messages_by_pair`."""
    direction = F.explode(F.lit(["sent", "received"])).alias("side")
    is_sent = F.col("side") == "sent"
    has_receiver = F.col("receiver_id").isNotNull()
    participant_id = F.when(is_sent, F.col("user_id")).otherwise(F.col("receiver_id"))
    return (
        pair_counts.select("*", direction)
        .filter(is_sent | has_receiver)
        .groupBy(participant_id.alias("user_id"), "event_date")
        .agg(
            sum_if(is_sent, "messages").alias("messages_sent"),
            F.count_if(is_sent & has_receiver).alias("users_sent"),
            sum_if(~is_sent, "messages").alias("messages_received"),
            F.count_if(~is_sent).alias("users_received"),
        )
    )


def merge_user_days(feed_facts: DataFrame, message_facts: DataFrame) -> DataFrame:
    """Full-join feed and message facts into all six counters per user and date, with that day's feed attributes."""
    counters = (f"coalesce({name}, 0) AS {name}" for name in COUNTERS)
    return feed_facts.join(message_facts, USER_DAY_KEYS, "full").selectExpr(
        "event_date", "user_id", *PROFILE, *counters
    )


def fill_profiles(facts: DataFrame, profiles: DataFrame) -> DataFrame:
    """Fill null attributes in user-day facts from the user's row in ``profiles``."""
    fallback_profiles = profiles.withColumnsRenamed(
        {name: f"usual_{name}" for name in PROFILE}
    )
    columns = (
        f"coalesce({name}, usual_{name}) AS {name}" if name in PROFILE else name
        for name in facts.columns
    )
    return facts.join(fallback_profiles, "user_id", "left").selectExpr(*columns)


def user_days(
    feed: DataFrame,
    messages: DataFrame,
    date_filter: Column | None = None,
    profiles: DataFrame | None = None,
) -> DataFrame:
    """Build user-day facts for the dates matching ``date_filter``.

    Profiles are derived from the full log history; pass precomputed ``profiles`` to avoid scanning other dates.
    """
    events = combine_logs(feed, messages)
    if date_filter is not None:
        feed = feed.filter(date_filter)
        messages = messages.filter(date_filter)
    facts = merge_user_days(
        feed_user_days(feed), message_user_days(count_messages_by_pair(messages))
    )
    if profiles is None and date_filter is not None:
        # Full history is only needed for users with a null attribute on the selected dates.
        facts = materialize(facts)
        incomplete_users = Lookup(
            facts.filter(any_null(PROFILE)).select("user_id").distinct()
        )
        events = (
            incomplete_users.join(events, ["user_id"], "left_semi")
            if incomplete_users.is_small()
            else events
        )
    return fill_profiles(
        facts, get_current_profiles(events) if profiles is None else profiles
    )


def activity_cube(facts: DataFrame, dimensions: Sequence[str] = PROFILE) -> DataFrame:
    """Sum user-day facts by date and each dimension in a single aggregation."""
    return aggregate_by_segment(facts, ["event_date"], dimensions, totals(*COUNTERS))


def find_late_events(events: DataFrame, load_delay: timedelta) -> DataFrame:
    """Return events that arrived after their date's load, which runs ``load_delay`` after the start of that date."""
    return events.filter(
        F.col("loaded_at")
        > F.col("event_date").cast("timestamp_ntz") + F.lit(load_delay)
    )


def normalize_and_deduplicate(stored_cube: DataFrame) -> DataFrame:
    """Normalize numeric labels (``25.0`` to ``25``) and keep the row with the largest counters for each key.

    Counters are compared in ``COUNTERS`` order. ``copies`` is the key's row count before deduplication.
    """
    label = F.col("dimension_value")
    is_numeric = F.col("dimension").isin("gender", "age")
    normalized_label = F.when(
        is_numeric, F.regexp_replace(label, r"\A(-?[0-9]+)\.0\z", "$1")
    ).otherwise(label)
    return (
        stored_cube.withColumn("dimension_value", normalized_label)
        .groupBy(*CUBE_KEY)
        .agg(F.max(F.struct(*COUNTERS)).alias("fullest"), F.count("*").alias("copies"))
        .select(*CUBE_KEY, "fullest.*", "copies")
    )


def reconcile(stored_cube: DataFrame, feed: DataFrame) -> DataFrame:
    """Validate the stored cube and return each date's first failed check, or ``ok``.

    Checks, in order: ``missing`` (no rows), ``repeated`` (duplicate keys), ``incomplete`` (a dimension is
    absent or its totals differ), ``unbalanced`` (sent differs from received) and ``stale`` (the stored
    view count no longer matches the feed log).
    """
    dimension_totals = (
        stored_cube.groupBy(*CUBE_KEY)
        .agg(F.count("*").alias("copies"), *totals(*COUNTERS))
        .groupBy("event_date", "dimension")
        .agg(
            F.sum("copies").alias("stored_rows"),
            F.max("copies").alias("copies"),
            *totals(*COUNTERS),
        )
    )
    profile_totals = F.when(F.col("dimension").isin(*PROFILE), F.struct(*COUNTERS))
    is_os_dimension = F.col("dimension") == "os"
    is_unbalanced = F.expr(
        "messages_sent != messages_received OR users_sent != users_received"
    )
    daily_checks = dimension_totals.groupBy("event_date").agg(
        *totals("stored_rows"),
        sum_if(is_os_dimension, "views").alias("stored_views"),
        (F.max("copies") > 1).alias("repeated"),
        (
            (F.count(profile_totals) < len(PROFILE))
            | (F.min(profile_totals) != F.max(profile_totals))
        ).alias("incomplete"),
        F.bool_or(is_os_dimension & is_unbalanced).alias("unbalanced"),
    )
    log_views = feed.groupBy("event_date").agg(
        F.count_if(F.col("action") == VIEW).alias("log_views")
    )
    status = (
        F.when(F.col("stored_rows").isNull(), "missing")
        .when(F.col("repeated"), "repeated")
        .when(F.col("incomplete"), "incomplete")
        .when(F.col("unbalanced"), "unbalanced")
        .when(F.col("stored_views") != F.col("log_views"), "stale")
        .otherwise("ok")
    )
    count_cols = ["stored_rows", "stored_views", "log_views"]
    results = daily_checks.join(log_views, "event_date", "full").select(
        "event_date", *count_cols, status.alias("status")
    )
    return results.fillna(0, count_cols)
