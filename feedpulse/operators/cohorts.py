"""New-user cohorts and retention.

Every window here runs over the dates or weeks of one user or cohort, so partition size is bounded
by the date range regardless of how many events a user has.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.functions.labels import UNKNOWN
from feedpulse.functions.periods import date_literal, period_start
from feedpulse.operators.activity import is_feed_event, is_message_event
from feedpulse.operators.joins import cross_join_values
from feedpulse.scratch import materialize
from feedpulse.sources.logs import FEED, MESSAGES

# New-user definitions: first use of each product (PER_LOG) or first use of the app overall (GLOBAL).
PER_LOG = "per_log"
GLOBAL = "global"

FIRST_SEEN_SCHEMA = {
    "user_id": "bigint",
    "first_feed_date": "date",
    "first_message_date": "date",
    "first_date": "date",
    "last_date": "date",
}


def first_seen(events: DataFrame, *group_cols: str | Column) -> DataFrame:
    """Return each user's first date in each log, and their first and last active dates overall."""
    event_date = F.col("event_date")
    return events.groupBy(*group_cols, "user_id").agg(
        F.min(F.when(is_feed_event(), event_date)).alias("first_feed_date"),
        F.min(F.when(is_message_event(), event_date)).alias("first_message_date"),
        F.min(event_date).alias("first_date"),
        F.max(event_date).alias("last_date"),
    )


def merge_first_seen(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge two :func:`first_seen` tables. The merge is order-independent and idempotent."""
    min_date_aggs = [
        F.min(name).alias(name)
        for name in ("first_feed_date", "first_message_date", "first_date")
    ]
    return (
        existing.unionByName(batch)
        .groupBy("user_id")
        .agg(*min_date_aggs, F.max("last_date").alias("last_date"))
    )


def first_events(first_seen_df: DataFrame) -> DataFrame:
    """Unpivot a :func:`first_seen` table into each user's first event per log."""
    first_date_cols = [
        F.col("first_feed_date").alias(FEED.name),
        F.col("first_message_date").alias(MESSAGES.name),
    ]
    return first_seen_df.unpivot(
        "user_id", first_date_cols, "log_name", "event_date"
    ).filter("event_date IS NOT NULL")


def cohort_members(first_seen_df: DataFrame) -> DataFrame:
    """Return one row per user and date on which they first used a product, from a :func:`first_seen` table."""
    start_dates = F.array_distinct(
        F.array_compact(F.array("first_feed_date", "first_message_date"))
    )
    return first_seen_df.select("user_id", F.explode(start_dates).alias("start_date"))


def daily_new_users(
    user_days: DataFrame, bases: Sequence[str] = (PER_LOG,)
) -> DataFrame:
    """Count ``new_users`` per basis and active date, and how many of them ``returned`` the next day."""
    if not set(bases) <= {PER_LOG, GLOBAL}:
        raise ValueError(f"a basis must be {PER_LOG!r} or {GLOBAL!r}")
    user_window = Window.partitionBy("user_id").orderBy("event_date")
    new_to_feed, new_to_messenger = (
        (F.col(count_col) > 0)
        & (F.sum(count_col).over(user_window) == F.col(count_col))
        for count_col in ("feed_rows", "messages")
    )
    flagged = user_days.select(
        "event_date",
        (new_to_feed | new_to_messenger).alias("new_to_product"),
        (F.row_number().over(user_window) == 1).alias("new_to_app"),
        (F.lead("event_date").over(user_window) == F.date_add("event_date", 1)).alias(
            "returns"
        ),
    )
    is_new = F.when(F.col("basis") == GLOBAL, F.col("new_to_app")).otherwise(
        F.col("new_to_product")
    )
    return (
        cross_join_values(flagged, "basis", bases)
        .groupBy("basis", "event_date")
        .agg(
            F.count_if(is_new).alias("new_users"),
            F.count_if(is_new & F.col("returns")).alias("returned"),
        )
    )


def next_day_retention(
    new_user_counts: DataFrame, end_date: date | None = None
) -> DataFrame:
    """Return each date's new users along with the next-day retention of the previous date's cohort.

    ``retention`` is the number of users who returned and ``percent_retention`` is their share, as a fraction.
    The output ends at ``end_date``, which defaults to the last active date.
    """
    last_date = (
        date_literal(end_date)
        if end_date
        else F.max("event_date").over(Window.partitionBy("basis"))
    )
    explode_days_sql = """inline(array(
        struct(event_date, new_users, 0L AS cohort, 0L AS returned),
        struct(date_add(event_date, 1) AS event_date, 0L AS new_users, new_users AS cohort, returned)))"""
    return (
        new_user_counts.withColumn("last_date", last_date)
        .filter("new_users > 0")
        .selectExpr("basis", "last_date", explode_days_sql)
        .filter("event_date <= last_date")
        .groupBy("basis", "event_date")
        .agg(
            F.sum("new_users").alias("new_users"),
            F.sum("returned").alias("retention"),
            F.try_divide(F.sum("returned"), F.sum("cohort")).alias("percent_retention"),
        )
    )


def daily_retention(user_days: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute day-N retention from one row per user and date, by first date and that day's ``group_cols`` values."""
    user_window = Window.partitionBy("user_id").orderBy("event_date")
    start_date = F.first("event_date").over(user_window)
    cohort_activity = user_days.select(
        *(F.first(name).over(user_window).alias(name) for name in group_cols),
        start_date.alias("start_date"),
        F.datediff("event_date", start_date).alias("day_n"),
    )
    counts = cohort_activity.groupBy(*group_cols, "start_date", "day_n").agg(
        F.count("*").alias("users")
    )
    return _with_retention_rate(counts, [*group_cols, "start_date"]).select(
        *group_cols, "start_date", "day_n", "cohort_size", "users", "rate"
    )


def days_with_source(feed: DataFrame) -> DataFrame:
    """Return one row per user and date, with the minimum non-null ``source`` at that day's earliest timestamp."""
    earliest_event = F.min(
        F.struct("ts", F.col("source").isNull().alias("is_missing"), "source")
    )
    return (
        feed.groupBy("user_id", "event_date", "source")
        .agg(F.min("ts").alias("ts"))
        .groupBy("user_id", "event_date")
        .agg(F.coalesce(earliest_event["source"], F.lit(UNKNOWN)).alias("source"))
    )


def cohort_return_rates(
    feed: DataFrame, day_offsets: Sequence[int] = (1, 7)
) -> DataFrame:
    """Return each daily feed cohort's size and ``day<N>_rate``, which is null if the log ends before day N."""
    retention = materialize(
        daily_retention(feed.select("user_id", "event_date").distinct())
    )
    last_date = retention.select(F.max(F.date_add("start_date", "day_n"))).scalar()
    cohorts = retention.groupBy("start_date").agg(
        F.max("cohort_size").alias("new_users"),
        *(
            F.sum(F.when(F.col("day_n") == n, F.col("rate")).otherwise(0.0)).alias(
                f"day{n}_rate"
            )
            for n in day_offsets
        ),
    )
    return cohorts.withColumns(
        {
            f"day{n}_rate": F.when(
                F.date_add("start_date", n) <= last_date, F.col(f"day{n}_rate")
            )
            for n in day_offsets
        }
    )


def user_weeks(events: DataFrame) -> DataFrame:
    """Return the distinct weeks in which each user was active."""
    return events.select("user_id", period_start("week").alias("week_start")).distinct()


def weekly_cohorts(active_weeks: DataFrame) -> DataFrame:
    """Count active ``users`` and ``unbroken_users`` (active every week so far) per cohort week and week offset."""
    user_window = Window.partitionBy("user_id").orderBy("week_start")
    start_week = F.first("week_start").over(user_window)
    cohort_activity = active_weeks.select(
        start_week.alias("start_week"),
        (F.datediff("week_start", start_week) / 7).cast("int").alias("week_n"),
        (F.row_number().over(user_window) - 1).alias("earlier_weeks"),
    )
    counts = cohort_activity.groupBy("start_week", "week_n").agg(
        F.count("*").alias("users"),
        F.count_if(F.col("week_n") == F.col("earlier_weeks")).alias("unbroken_users"),
    )
    retention = _with_retention_rate(counts, ["start_week"])
    return retention.select(
        "start_week", "week_n", "cohort_size", "users", "unbroken_users", "rate"
    )


def lifecycle(active_weeks: DataFrame) -> DataFrame:
    """Count users per week as ``new``, ``retained``, ``returning`` (reactivated) or ``lost`` (churned that week)."""
    user_window = Window.partitionBy("user_id").orderBy("week_start")
    previous_active_week = F.lag("week_start").over(user_window)
    next_week = F.date_add("week_start", 7)
    status = F.when(previous_active_week.isNull(), "new").when(
        F.datediff("week_start", previous_active_week) == 7, "retained"
    )
    is_active_next_week = F.lead("week_start").over(user_window).eqNullSafe(next_week)
    active_counts = materialize(
        active_weeks.select(
            "week_start",
            status.otherwise("returning").alias("status"),
            is_active_next_week.alias("stays"),
        )
        .groupBy("week_start", "status")
        .agg(F.count("*").alias("users"), F.count_if(~F.col("stays")).alias("leaving"))
    )
    churned_counts = (
        active_counts.filter(
            (F.col("leaving") > 0)
            & (F.col("week_start") < active_counts.select(F.max("week_start")).scalar())
        )
        .groupBy(next_week.alias("week_start"))
        .agg(F.lit("lost").alias("status"), F.sum("leaving").alias("users"))
    )
    return active_counts.drop("leaving").unionByName(churned_counts)


def messenger_uptake(first_seen_df: DataFrame) -> DataFrame:
    """Summarize time to first message for each weekly feed cohort, from a :func:`first_seen` table."""
    days_to_message = F.datediff("first_message_date", "first_feed_date")
    return (
        first_seen_df.filter("first_feed_date IS NOT NULL")
        .groupBy(period_start("week", "first_feed_date").alias("start_week"))
        .agg(
            F.count("*").alias("users"),
            F.count_if(days_to_message < 0).alias("messaged_before"),
            F.count_if(days_to_message == 0).alias("messaged_same_day"),
            F.count_if(days_to_message > 0).alias("messaged_later"),
            F.count_if(days_to_message.isNull()).alias("never_messaged"),
            # The exact median keeps one counter per distinct number of days, not one per user.
            F.median(F.when(days_to_message > 0, days_to_message)).alias("median_days"),
        )
    )


def _with_retention_rate(counts: DataFrame, cohort_keys: Sequence[str]) -> DataFrame:
    """Add ``cohort_size`` and ``rate``. All members are active in the first period, so size is the maximum count."""
    with_size = counts.withColumn(
        "cohort_size", F.max("users").over(Window.partitionBy(*cohort_keys))
    )
    return with_size.withColumn("rate", F.col("users") / F.col("cohort_size"))
