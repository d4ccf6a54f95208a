"""Stages of the daily reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.functions.measures import action_counts, ctr, percent, rounded_ratio
from feedpulse.functions.periods import DateRange, date_literal, period_start
from feedpulse.operators import cohorts, digests, posts
from feedpulse.operators.activity import feed_activity, feed_kpis, user_activity
from feedpulse.operators.ordering import get_top_n_per_group
from feedpulse.operators.series import unpivot_metrics
from feedpulse.plans.defaults import RUN_DATE
from feedpulse.plans.reports import APP_REPORT_DAYS, FEED_REPORT_DAYS, app_daily_kpis
from feedpulse.plans.users import user_day_segments
from feedpulse.scratch import new_scratch_path
from feedpulse.sources.logs import read_events, read_feed
from feedpulse.sources.outputs import CSV_FORMAT, write_csv

# A week of day-1 retention requires one extra day of cohorts.
COHORT_DAYS = APP_REPORT_DAYS + 1


def reported_feed(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the feed events for the complete days covered by the feed report."""
    return read_feed(spark, data_dir).filter(
        DateRange.before(run_date, FEED_REPORT_DAYS).covers()
    )


def report_calendar(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each event date with its row count, days before ``run_date``, and reporting periods."""
    daily_counts = (
        read_events(spark, data_dir)
        .groupBy("event_date")
        .agg(F.count("*").alias("row_count"))
    )
    return daily_counts.withColumns(
        {
            "days_ago": F.datediff(date_literal(run_date), "event_date"),
            "first_reported_on": F.date_add("event_date", 1),
            "week_start": period_start("week"),
            "month_start": period_start("month"),
        }
    )


def feed_daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the feed's active users, views, likes and CTR per day."""
    return feed_kpis(feed_activity(read_feed(spark, data_dir), "event_date"))


def feed_kpi_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the daily feed KPIs to long format, with values as doubles, for charts and comparisons."""
    return unpivot_metrics(
        feed_daily_kpis(spark, data_dir),
        ["event_date"],
        ["dau", "views", "likes", "ctr"],
    )


def latest_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two most recent values of each feed KPI, with the latest in ``place`` 1."""
    return get_top_n_per_group(
        feed_kpi_series(spark, data_dir), ["metric"], [F.desc("event_date")], 2
    )


def displayed_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily CTR rounded for display: a ratio to three decimals and a percentage to two."""
    daily_counts = (
        read_feed(spark, data_dir).groupBy("event_date").agg(*action_counts())
    )
    return daily_counts.withColumns(
        {
            "ctr": rounded_ratio(F.col("likes"), F.col("views"), 3),
            "ctr_pct": percent("likes", "views", 2),
        }
    )


def feed_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feed report text for each day."""
    daily_kpis = feed_daily_kpis(spark, data_dir).withColumn(
        "ctr_pct", percent("likes", "views", 2)
    )
    return daily_kpis.select("event_date", digests.format_feed_digest().alias("digest"))


def reported_user_days(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the feed user-days, with message counts, that roll up to the app report's week of KPIs."""
    return user_day_segments(spark, data_dir).filter(
        DateRange.before(run_date, APP_REPORT_DAYS).covers()
    )


def last_app_days(
    spark: SparkSession, data_dir: str, days: int = APP_REPORT_DAYS
) -> DataFrame:
    """Return app KPIs for the ``days`` active dates before the latest one, which is still incomplete."""
    return (
        app_daily_kpis(spark, data_dir)
        .orderBy(F.desc("event_date"))
        .offset(1)
        .limit(days)
    )


def first_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's first-seen date in each log."""
    return (
        read_events(spark, data_dir)
        .groupBy("log_name", "user_id")
        .agg(F.min("event_date").alias("start_date"))
    )


def recent_first_dates(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return first-seen dates in the cohort window. Filtering events first would count existing users as new."""
    return first_dates(spark, data_dir).filter(
        DateRange.before(run_date, COHORT_DAYS).covers("start_date")
    )


def new_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the members of each daily cohort. A user first seen in both products on the same day appears once."""
    return cohorts.cohort_members(cohorts.first_seen(read_events(spark, data_dir)))


def active_user_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct dates on which each user used the feed or sent a message."""
    return read_events(spark, data_dir).select("user_id", "event_date").distinct()


def cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each cohort member to their active dates."""
    return new_users(spark, data_dir).join(
        active_user_days(spark, data_dir), "user_id", "left"
    )


def cohort_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each daily cohort's size and the number of users retained on day 1."""
    daily_cohorts = cohorts.daily_new_users(
        user_activity(read_events(spark, data_dir), "event_date")
    )
    return daily_cohorts.filter("new_users > 0").selectExpr(
        "event_date AS start_date", "new_users", "returned"
    )


def later_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all cohorts except the first, which includes users who predate the logs."""
    return cohort_counts(spark, data_dir).orderBy("start_date").offset(1)


def count_changes(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the absolute and percentage change in the five app count metrics for each day of the report week."""
    return (
        _last_week_changes(spark, data_dir, run_date)
        .filter("metric != 'retention'")
        .drop("line")
    )


def retention_changes(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the change in day-1 retention, in percentage points, for each day of the report week."""
    changes = _last_week_changes(spark, data_dir, run_date).filter(
        "metric = 'retention'"
    )
    return changes.selectExpr(
        "event_date", "value AS rate_pct", "abs_diff AS point_diff", "direction"
    )


def app_lines(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the formatted report line for each app metric and day of the report week."""
    return _last_week_changes(spark, data_dir, run_date).select(
        "event_date", "metric", "line"
    )


def app_digests(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Build the app report text for each day of the report week."""
    return digests.build_app_digests(_last_week_changes(spark, data_dir, run_date))


def post_ctrs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each post's lifetime CTR, which is null for posts with no views."""
    post_events = read_feed(spark, data_dir).filter("post_id IS NOT NULL")
    return post_events.groupBy("post_id").agg(*action_counts()).withColumn("ctr", ctr())


def top_posts(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the most viewed posts for the day before ``run_date``."""
    previous_day_feed = read_feed(spark, data_dir).filter(
        DateRange.before(run_date).covers()
    )
    return posts.get_most_viewed_posts(posts.post_days(previous_day_feed)).drop(
        "event_date"
    )


def exported_top_posts(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Write the top posts in the report's pipe-delimited attachment format and read them back."""
    ranked_posts = top_posts(spark, data_dir, run_date)
    path = new_scratch_path(spark, "attachment")
    write_csv(ranked_posts, path, ["place"], posts.TOP_POST_COLUMNS)
    return spark.read.csv(
        path, ranked_posts.select(*posts.TOP_POST_COLUMNS).schema, **CSV_FORMAT
    )


def _last_week_changes(spark: SparkSession, data_dir: str, run_date: date) -> DataFrame:
    metrics = digests.daily_app_metrics(
        read_events(spark, data_dir), DateRange.before(run_date, APP_REPORT_DAYS + 1)
    )
    return digests.app_metric_changes(metrics).filter(
        DateRange.before(run_date, APP_REPORT_DAYS).covers()
    )
