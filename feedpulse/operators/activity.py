"""User activity aggregations and the KPIs derived from them.

``events`` is the union of the feed and message logs, distinguished by ``log_name``. A user is active if they
have any feed event or send a message; receiving one does not count. Events are first aggregated to one row
per user and period. Partial aggregation runs before the shuffle, so highly active users cause little skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedpulse.functions.measures import action_counts, ctr, sum_if, totals
from feedpulse.functions.periods import explode_grains
from feedpulse.sources.logs import FEED, MESSAGES

ACTIVITY = ("feed_rows", "views", "likes", "messages")


def is_feed_event() -> Column:
    return F.expr(f"log_name = '{FEED.name}'")


def is_message_event() -> Column:
    return F.expr(f"log_name = '{MESSAGES.name}'")


def user_activity(events: DataFrame, *periods: str | Column) -> DataFrame:
    """Count feed events, views, likes and sent messages per period and user."""
    return events.groupBy(*periods, "user_id").agg(
        F.count_if(is_feed_event()).alias("feed_rows"),
        *action_counts(),
        F.count_if(is_message_event()).alias("messages"),
    )


def feed_activity(feed: DataFrame, *keys: str | Column) -> DataFrame:
    """Count views and likes per grouping key and user."""
    return feed.groupBy(*keys, "user_id").agg(*action_counts())


def merge_counts(partial_counts: DataFrame, *keys: str) -> DataFrame:
    """Merge partial counts by grouping on ``keys`` and summing all other columns."""
    return partial_counts.groupBy(*keys).agg(
        *totals(*(name for name in partial_counts.columns if name not in keys))
    )


def feed_kpis(daily_activity: DataFrame) -> DataFrame:
    """Compute daily active users, views, likes and CTR from one row per date and feed user."""
    daily_totals = daily_activity.groupBy("event_date").agg(
        F.count("*").alias("dau"), *totals("views", "likes")
    )
    return daily_totals.withColumn("ctr", ctr())


def app_kpis(daily_activity: DataFrame) -> DataFrame:
    """Compute daily KPIs from :func:`user_activity` grouped by date.

    ``dau`` and ``messages`` cover users with feed activity that day; ``dau_all`` and
    ``messages_all`` also include users who only sent messages.
    """
    has_feed_activity = F.col("feed_rows") > 0
    daily_totals = daily_activity.groupBy("event_date").agg(
        F.count_if(has_feed_activity).alias("dau"),
        *totals("views", "likes"),
        sum_if(has_feed_activity, "messages").alias("messages"),
        F.count("*").alias("dau_all"),
        F.sum("messages").alias("messages_all"),
    )
    return daily_totals.select(
        "event_date",
        "dau",
        "views",
        "likes",
        ctr().alias("ctr"),
        "messages",
        "dau_all",
        "messages_all",
    )


def product_usage(daily_activity: DataFrame, *grains: str) -> DataFrame:
    """Segment each period's active users by product: feed only, messenger only, or both."""
    period_activity = merge_counts(
        daily_activity.select(explode_grains(*grains), "user_id", *ACTIVITY),
        "grain",
        "period_start",
        "user_id",
    )
    usage = (
        F.when(F.col("messages") == 0, "feed_only")
        .when(F.col("feed_rows") == 0, "messenger_only")
        .otherwise("both")
    )
    return period_activity.groupBy("grain", "period_start", usage.alias("usage")).agg(
        F.count("*").alias("users"), *totals("views", "likes", "messages")
    )
