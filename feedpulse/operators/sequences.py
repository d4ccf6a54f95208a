"""Event sequence analysis: like-to-view attribution, message replies and profile change history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedpulse.functions.measures import LIKE, VIEW, action_counts
from feedpulse.operators.joins import apply_bloom_filter
from feedpulse.operators.ordering import compute_exact_quantiles
from feedpulse.operators.timelines import (
    find_skewed_keys,
    find_skewed_timelines,
    with_neighbours,
)
from feedpulse.scratch import materialize, materialize_to_parquet
from feedpulse.sources.schemas import ATTRIBUTES

_HISTORY_KEY = ["user_id", "log_name"]


def attribute_likes(feed: DataFrame) -> DataFrame:
    """Attribute each distinct like to the user's latest view of the post at or before it, or report why none exists."""
    keys = ["user_id", "post_id"]
    actions = feed.filter(
        F.col("post_id").isNotNull() & F.col("action").isin(VIEW, LIKE)
    )
    actions_by_ts = (
        actions.groupBy(*keys, "ts")
        .agg(*action_counts())
        .selectExpr(*keys, "ts", "likes AS copies", "if(views > 0, ts, NULL) AS view")
    )
    # Even a heavily skewed user has few rows for most posts, and those timelines need no hourly partitioning.
    skewed_keys = find_skewed_timelines(actions, keys)
    is_like = F.col("copies") > 0
    likes = with_neighbours(
        actions_by_ts,
        keys,
        ["ts"],
        earlier=["view"],
        later=["view"],
        busy=skewed_keys,
        keep=is_like,
    )
    view_ts = F.coalesce("view", "earlier_view")
    status = F.when(view_ts.isNotNull(), "matched").when(
        F.col("later_view").isNotNull(), "viewed_later"
    )
    return likes.select(
        *keys,
        F.col("ts").alias("like_ts"),
        "copies",
        view_ts.alias("view_ts"),
        _elapsed_seconds(view_ts, F.col("ts")).alias("delay_seconds"),
        status.otherwise("never_viewed").alias("status"),
    )


def get_conversation_turns(messages: DataFrame) -> DataFrame:
    """Return the ``event_date`` and reply ``wait`` of each conversation turn (consecutive messages from one sender)."""
    deduplicated = (
        messages.filter("user_id != receiver_id")
        .selectExpr(
            "least(user_id, receiver_id) AS a",
            "greatest(user_id, receiver_id) AS b",
            "ts",
            "user_id",
        )
        .distinct()
        .selectExpr(
            "*",
            "if(user_id = a, ts, NULL) AS from_a",
            "if(user_id = b, ts, NULL) AS from_b",
        )
    )
    timeline = with_neighbours(
        deduplicated,
        ["a", "b"],
        ["ts", "user_id"],
        earlier=["user_id"],
        later=["from_a", "from_b"],
    )
    wait_seconds = _elapsed_seconds(
        F.col("ts"), F.expr("if(user_id = a, later_from_b, later_from_a)")
    )
    turn_starts = timeline.filter("user_id IS DISTINCT FROM earlier_user_id")
    return turn_starts.select(
        F.to_date("ts").alias("event_date"), wait_seconds.alias("wait")
    )


def compute_daily_reply_stats(messages: DataFrame) -> DataFrame:
    """Compute daily turn and reply counts, reply rate, and median and p90 wait from :func:`get_conversation_turns`."""
    waits = materialize(
        get_conversation_turns(messages).selectExpr(
            "event_date", "double(wait) AS value"
        )
    )
    counts = waits.groupBy("event_date").agg(
        F.count("*").alias("turns"), F.count("value").alias("answered")
    )
    quantiles = compute_exact_quantiles(
        waits, ["event_date"], {"median_wait": 0.5, "p90_wait": 0.9}
    ).drop("n")
    return counts.withColumn("reply_rate", F.col("answered") / F.col("turns")).join(
        quantiles, "event_date", "left"
    )


def build_profile_versions(events: DataFrame) -> DataFrame:
    """Build an SCD Type 2 attribute history per log and user, with a version for the first event and each change.

    Null attributes are forward-filled, and conflicting values at the same timestamp resolve to the maximum.
    """
    first_observations = materialize_to_parquet(
        _get_first_observations(events), "sightings"
    )
    skewed_keys = find_skewed_keys(first_observations, ["user_id"], "sum(events)")
    grouped = _get_change_candidates(events, first_observations).groupBy(
        *_HISTORY_KEY, "ts"
    )
    deduplicated = grouped.agg(*(F.max(name).alias(name) for name in ATTRIBUTES))
    filled_values = {name: F.coalesce(name, f"earlier_{name}") for name in ATTRIBUTES}
    change_flags = [
        ~value.eqNullSafe(F.col(f"earlier_{name}"))
        for name, value in filled_values.items()
    ]
    is_start = F.greatest(F.col("number") == 1, *change_flags)
    versions = with_neighbours(
        deduplicated,
        _HISTORY_KEY,
        ["ts"],
        earlier=ATTRIBUTES,
        busy=skewed_keys,
        keep=is_start,
    ).select(
        *_HISTORY_KEY,
        "ts",
        *(value.alias(name) for name, value in filled_values.items()),
    )
    return with_neighbours(
        versions, _HISTORY_KEY, ["ts"], later=["ts"], busy=skewed_keys
    ).selectExpr(
        "log_name",
        "user_id",
        "number AS version",
        "ts AS valid_from",
        "later_ts AS valid_to",
        *ATTRIBUTES,
    )


def _get_first_observations(events: DataFrame) -> DataFrame:
    """Return the earliest ``ts`` and the ``events`` count per log, user and combination of attributes."""
    # Group rows with a null timestamp separately, since min ignores nulls.
    grouped = events.groupBy(
        *_HISTORY_KEY, *ATTRIBUTES, F.isnull("ts").alias("undated")
    )
    return grouped.agg(F.min("ts").alias("ts"), F.count("*").alias("events")).drop(
        "undated"
    )


def _get_change_candidates(
    events: DataFrame, first_observations: DataFrame
) -> DataFrame:
    """Return a subset of events, possibly with duplicates, that yields the same versions as the full input.

    Only users with multiple values for an attribute need all their events. For other users, the only change is a
    value appearing for the first time, which :func:`_get_first_observations` already captures.
    """
    has_changes = F.greatest(*(F.min(name) != F.max(name) for name in ATTRIBUTES))
    changed_users = (
        first_observations.groupBy(*_HISTORY_KEY)
        .agg(has_changes.alias("changes"))
        .filter("changes")
    )
    cols = [*_HISTORY_KEY, "ts", *ATTRIBUTES]
    key_hash = F.xxhash64(*_HISTORY_KEY)
    return apply_bloom_filter(
        events.select(cols), key_hash, changed_users.select(key_hash)
    ).union(first_observations.select(cols))


def _elapsed_seconds(start: Column, end: Column) -> Column:
    return F.floor((end - start).cast("decimal(19, 6)")).cast("bigint")
