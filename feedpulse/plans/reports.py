"""Daily reports and their underlying time series.

Each report writes its text and data to ``<output>/run_date=<date>`` for a mailer or chat bot to send.
Retries overwrite that output. If ``output`` is omitted, a new directory under the shared scratch path is used.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.concurrency import run_concurrently
from feedpulse.functions.measures import percent
from feedpulse.functions.periods import DAY, DateRange, day_label, on_or_after
from feedpulse.operators import digests, posts
from feedpulse.operators.activity import (
    app_kpis,
    feed_activity,
    feed_kpis,
    user_activity,
)
from feedpulse.operators.cohorts import first_events
from feedpulse.operators.series import (
    compute_day_over_day,
    fill_missing_dates,
    unpivot_metrics,
)
from feedpulse.plans.defaults import RUN_DATE
from feedpulse.plans.users import first_seen_table
from feedpulse.scratch import materialize, new_scratch_path
from feedpulse.sources.ledger import ChangeTracker, LogState
from feedpulse.sources.logs import read_events, read_feed
from feedpulse.sources.outputs import write_csv, write_csv_per_date, write_message

FEED_REPORT_DAYS = 8
APP_REPORT_DAYS = 7


def feed_report(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    output: str | None = None,
    approximate: bool = False,
) -> DataFrame:
    """Report yesterday's feed DAU, views, likes and CTR, along with an eight-day time series.

    Writes ``feed_digest`` and ``feed_series``. In the returned rows, ``digest`` is set only for yesterday.
    With ``approximate``, DAU is estimated with about 1% error, which avoids shuffling user IDs.
    """
    output_dir = _get_run_output_dir(spark, output, run_date)
    daily_metrics = digests.daily_feed_metrics(
        read_feed(spark, data_dir),
        DateRange.before(run_date, FEED_REPORT_DAYS),
        approximate,
    )
    digest = F.when(
        DateRange.before(run_date).covers(), digests.format_feed_digest()
    ).alias("digest")
    report = materialize(
        daily_metrics.select(
            "event_date",
            day_label().alias("label"),
            "dau",
            "views",
            "likes",
            "ctr",
            "ctr_pct",
            digest,
        )
    )
    message = F.coalesce(F.max("digest"), F.lit("The feed had no activity yesterday."))
    series = report.select("event_date", "label", *digests.FEED_METRICS)
    run_concurrently(
        spark,
        lambda: write_message(report.select(message), f"{output_dir}/feed_digest"),
        lambda: write_csv(series, f"{output_dir}/feed_series", ["event_date"]),
    )
    return report


def app_report(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    output: str | None = None,
    first_seen: str | None = None,
) -> DataFrame:
    """Report yesterday's user and event metrics with day-over-day changes.

    Writes ``app_digest``, a week of ``app_series`` and yesterday's ``top_posts``. Identifying new users requires
    a full history scan, unless ``first_seen`` points to the table maintained by ``first_seen_upsert``.
    """
    output_dir = _get_run_output_dir(spark, output, run_date)
    is_yesterday = DateRange.before(run_date).covers()
    week = DateRange.before(run_date, APP_REPORT_DAYS)
    if first_seen:
        events = _read_recent_events(spark, data_dir, first_seen, week.first - DAY)
    else:
        events = read_events(spark, data_dir)
    top_posts = posts.get_most_viewed_posts(
        posts.post_days(read_feed(spark, data_dir).filter(is_yesterday))
    )
    daily_metrics, _ = run_concurrently(
        spark,
        lambda: materialize(digests.daily_app_metrics(events, week)),
        lambda: write_csv(
            top_posts, f"{output_dir}/top_posts", ["place"], posts.TOP_POST_COLUMNS
        ),
    )
    changes = materialize(
        digests.app_metric_changes(daily_metrics).filter(is_yesterday)
    )
    run_concurrently(
        spark,
        lambda: write_message(
            digests.build_app_digests(changes).select("digest"),
            f"{output_dir}/app_digest",
        ),
        lambda: write_csv(
            daily_metrics.withColumn("label", day_label()),
            f"{output_dir}/app_series",
            ["event_date"],
        ),
    )
    return changes.drop("event_date")


def report_series(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the chart data for both reports in long format, with missing dates filled in."""
    feed_dates, app_dates = (
        DateRange.before(run_date, days) for days in (FEED_REPORT_DAYS, APP_REPORT_DAYS)
    )
    daily_feed = digests.daily_feed_metrics(read_feed(spark, data_dir), feed_dates)
    feed = fill_missing_dates(daily_feed, feed_dates, ["dau", "views", "likes"])
    app = digests.daily_app_metrics(
        read_events(spark, data_dir), app_dates
    ).withColumnRenamed("retention", "retention_pct")
    series = unpivot_metrics(feed, ["event_date"], digests.FEED_METRICS).withColumn(
        "report", F.lit("feed")
    )
    app_metrics = ["dau", "new_users", "retention_pct", "views", "likes", "messages"]
    series = series.union(
        unpivot_metrics(app, ["event_date"], app_metrics).withColumn(
            "report", F.lit("app")
        )
    )
    return series.select(
        "report", "metric", "event_date", day_label().alias("label"), "value"
    )


def app_daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily active users, views, likes, CTR and messages, for feed users and for the whole app."""
    return app_kpis(user_activity(read_events(spark, data_dir), "event_date"))


def kpi_day_over_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the day-over-day change in each feed KPI. CTR changes are in percentage points."""
    daily_kpis = feed_kpis(feed_activity(read_feed(spark, data_dir), "event_date"))
    series = unpivot_metrics(
        daily_kpis.withColumn("ctr_pct", percent("likes", "views")),
        ["event_date"],
        digests.FEED_METRICS,
    )
    return compute_day_over_day(series, rates=["ctr_pct"])


def post_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute views, likes, CTR, viewers and first-time viewers per post and day."""
    return posts.compute_post_reach(read_feed(spark, data_dir))


def daily_top_posts(
    spark: SparkSession,
    data_dir: str,
    size: int = posts.TOP_POSTS_LIMIT,
    output: str | None = None,
) -> DataFrame:
    """Rank each day's most viewed posts and write one pipe-delimited file per day."""
    ranking = materialize(
        posts.get_most_viewed_posts(posts.post_days(read_feed(spark, data_dir)), size)
    )
    write_csv_per_date(
        ranking,
        output or new_scratch_path(spark, "top-posts"),
        ["place"],
        posts.TOP_POST_COLUMNS,
    )
    return ranking


def _read_recent_events(
    spark: SparkSession, data_dir: str, first_seen: str, needed_from: date
) -> DataFrame:
    """Read events, substituting the first-seen table for already processed dates before ``needed_from``."""
    is_unprocessed = ChangeTracker(spark, first_seen).unseen(
        LogState.of(spark, data_dir)
    )
    history = first_events(first_seen_table(spark, first_seen).read()).filter(
        ~on_or_after(needed_from)
    )
    return (
        read_events(spark, data_dir)
        .filter(on_or_after(needed_from) | is_unprocessed)
        .unionByName(history, True)
    )


def _get_run_output_dir(spark: SparkSession, output: str | None, run_date: date) -> str:
    return f"{output or new_scratch_path(spark, 'reports')}/run_date={run_date}"
