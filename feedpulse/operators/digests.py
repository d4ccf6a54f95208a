"""Metrics and message formatting for the daily feed and app digests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedpulse.functions.labels import format_decimal_label, format_number_label
from feedpulse.functions.measures import action_counts, ctr, percent
from feedpulse.functions.periods import DAY, DateRange, date_literal, day_label
from feedpulse.operators.activity import (
    app_kpis,
    feed_activity,
    feed_kpis,
    user_activity,
)
from feedpulse.operators.cohorts import daily_new_users, next_day_retention
from feedpulse.operators.series import (
    compute_day_over_day,
    fill_missing_dates,
    unpivot_metrics,
)
from feedpulse.operators.sketches import approx_distinct_users
from feedpulse.scratch import materialize

FEED_METRICS = ("dau", "views", "likes", "ctr_pct")

# App digest layout: section heading -> metric -> caption.
APP_SECTIONS = {
    "Audience": {
        "dau": "Active users",
        "new_users": "New users",
        "retention": "Day-1 retention",
    },
    "Events": {"views": "Views", "likes": "Likes", "messages": "Messages"},
}
APP_CAPTIONS = {
    metric: caption
    for section in APP_SECTIONS.values()
    for metric, caption in section.items()
}


def daily_feed_metrics(
    feed: DataFrame, dates: DateRange, approximate: bool = False
) -> DataFrame:
    """Compute feed KPIs for each date with data, including CTR as a percentage rounded to two decimals."""
    filtered_feed = feed.filter(dates.covers())
    if approximate:
        counts = filtered_feed.groupBy("event_date").agg(
            approx_distinct_users().alias("dau"), *action_counts()
        )
        kpis = counts.withColumn("ctr", ctr())
    else:
        kpis = feed_kpis(feed_activity(filtered_feed, "event_date"))
    return kpis.withColumn("ctr_pct", percent("likes", "views", digits=2))


def format_feed_digest() -> Column:
    """Format a row of :func:`daily_feed_metrics` as digest text."""
    return F.format_string(
        "Feed report for %s\nActive users: %d\nViews: %d\nLikes: %d\nCTR: %s",
        day_label(),
        "dau",
        "views",
        "likes",
        format_decimal_label("ctr_pct"),
    )


def daily_app_metrics(events: DataFrame, dates: DateRange) -> DataFrame:
    """Compute the six app metrics for every date in the range, plus ``retained``, the numerator of ``retention``.

    Identifying new users requires the full history, but events before the first relevant cohort only
    need to show that a user existed. They are clamped to a single date, leaving one row per user.
    """
    clamped_date = F.greatest("event_date", date_literal(dates.first - 2 * DAY)).alias(
        "event_date"
    )
    user_days = materialize(
        user_activity(
            events.filter(F.col("event_date") <= date_literal(dates.last)), clamped_date
        )
    )
    retention = next_day_retention(daily_new_users(user_days), dates.last).selectExpr(
        "event_date",
        "new_users",
        "retention AS retained",
        "100 * percent_retention AS retention",
    )
    daily_metrics = (
        app_kpis(user_days)
        .join(retention, "event_date", "full")
        .select("event_date", *APP_CAPTIONS, "retained")
    )
    return fill_missing_dates(
        daily_metrics,
        dates,
        ["dau", "new_users", "views", "likes", "messages", "retained"],
    )


def app_metric_changes(daily_metrics: DataFrame) -> DataFrame:
    """Return each metric of :func:`daily_app_metrics` with its day-over-day change and a formatted ``line``."""
    changes = compute_day_over_day(
        unpivot_metrics(daily_metrics, ["event_date", "retained"], list(APP_CAPTIONS)),
        rates=["retention"],
    )
    is_rate = F.col("metric") == "retention"
    caption = F.map_from_arrays(
        F.lit(list(APP_CAPTIONS)), F.lit(list(APP_CAPTIONS.values()))
    )[F.col("metric")]
    rate_label = F.when(
        is_rate,
        F.format_string("%s (%d retained)", format_decimal_label("value"), "retained"),
    )
    count_diff_label = F.format_string(
        "%s (%s)", format_number_label("abs_diff"), format_decimal_label("pct_diff")
    )
    diff_label = F.when(is_rate, format_decimal_label("abs_diff", " points")).otherwise(
        count_diff_label
    )
    change_label = F.when(
        F.col("direction").isNull(), "no comparison with the day before"
    ).otherwise(F.format_string("%s %s from the day before", "direction", diff_label))
    line = F.format_string(
        "%s: %s; %s",
        caption,
        rate_label.otherwise(format_number_label("value")),
        change_label,
    )
    return changes.withColumn("line", line).drop("retained")


def build_app_digests(changes: DataFrame) -> DataFrame:
    """Build one ``digest`` per date by grouping the lines of :func:`app_metric_changes` under section headings."""
    paragraphs = [F.format_string("App report for %s", day_label())]
    for heading, metrics in APP_SECTIONS.items():
        lines = [
            F.max(F.when(F.col("metric") == metric, F.col("line")))
            for metric in metrics
        ]
        paragraphs.append(F.concat_ws("\n", F.lit(heading), *lines))
    return changes.groupBy("event_date").agg(
        F.concat_ws("\n\n", *paragraphs).alias("digest")
    )
