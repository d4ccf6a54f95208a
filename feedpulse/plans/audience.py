"""Jobs that build the audience size and composition tables for the dashboards."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.functions.periods import DateRange
from feedpulse.operators import audience, sketches
from feedpulse.operators.activity import product_usage, user_activity
from feedpulse.plans.defaults import DROP_DAY
from feedpulse.scratch import new_scratch_path
from feedpulse.sources.logs import read_events, read_feed
from feedpulse.sources.schemas import ATTRIBUTES
from feedpulse.sources.tables import DatedTable


def feed_dashboard_metrics(
    spark: SparkSession, data_dir: str, attributes: Sequence[str] = ATTRIBUTES
) -> DataFrame:
    """Compute users, posts, views, likes and CTR by day, week and month, overall and by segment."""
    return audience.build_dashboard(read_feed(spark, data_dir), attributes)


def product_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment daily and weekly active users by product usage: feed only, messenger only, or both."""
    return product_usage(
        user_activity(read_events(spark, data_dir), "event_date"), "day", "week"
    )


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact feed DAU, rolling 7-day WAU, rolling 30-day MAU and stickiness (DAU / MAU)."""
    active_users = audience.trailing_audiences(
        read_feed(spark, data_dir), {"dau": 1, "wau": 7, "mau": 30}
    )
    return active_users.withColumn("stickiness", F.col("dau") / F.col("mau"))


def audience_drop(
    spark: SparkSession,
    data_dir: str,
    day: date = DROP_DAY,
    attributes: Sequence[str] = ATTRIBUTES,
) -> DataFrame:
    """Rank segments by their drop in active users on ``day``, relative to their mean over the previous seven days."""
    return audience.segment_shortfall(read_feed(spark, data_dir), day, attributes)


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each log's distinct users per 15-minute slot and per day without shuffling user IDs."""
    return sketches.estimate_active_users(read_events(spark, data_dir))


def approx_audience_rollup(
    spark: SparkSession,
    data_dir: str,
    dates: DateRange | None = None,
    target: str | None = None,
) -> DataFrame:
    """Write daily distinct-user sketches, then merge the stored sketches to estimate weekly and monthly active users.

    An incremental nightly run passes only its new ``dates``; the sketches already in ``target`` cover the rest.
    """
    events = read_events(spark, data_dir)
    sketch_table = DatedTable(
        spark, target or new_scratch_path(spark, "audiences"), sketches.SKETCH_SCHEMA
    )
    sketch_table.replace(
        sketches.build_daily_sketches(
            events.filter(dates.covers()) if dates else events
        )
    )
    return sketches.roll_up_sketches(sketch_table.read(), ["week", "month"])
