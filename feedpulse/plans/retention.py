"""User acquisition and retention jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.operators import cohorts
from feedpulse.operators.activity import user_activity
from feedpulse.operators.bands import IQR, with_bands
from feedpulse.operators.series import unpivot_metrics
from feedpulse.sources.logs import read_events, read_feed


def day1_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily new users and day-1 retention of the previous day's cohort.

    The ``per_log`` basis counts a user as new on first use of each product; ``global`` counts them only once.
    """
    user_days = user_activity(read_events(spark, data_dir), "event_date")
    return cohorts.next_day_retention(
        cohorts.daily_new_users(user_days, [cohorts.PER_LOG, cohorts.GLOBAL])
    )


def retention_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute day-N retention for each daily feed cohort, by acquisition source."""
    return cohorts.daily_retention(
        cohorts.days_with_source(read_feed(spark, data_dir)), ["source"]
    )


def new_user_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag daily spikes in new feed users and report each cohort's day-1 and day-7 retention."""
    rate_columns = ["day1_rate", "day7_rate"]
    cohort_stats = cohorts.cohort_return_rates(
        read_feed(spark, data_dir), [1, 7]
    ).withColumnRenamed("start_date", "period")
    return with_bands(
        unpivot_metrics(cohort_stats, ["period", *rate_columns], ["new_users"]),
        ["metric"],
        [IQR],
    ).select(
        F.col("period").alias("start_date"),
        F.col("value").cast("long").alias("new_users"),
        *IQR.band(),
        IQR.above().alias("is_anomaly"),
        *rate_columns,
    )


def weekly_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, returning and lost feed users per week."""
    return cohorts.lifecycle(cohorts.user_weeks(read_feed(spark, data_dir)))


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly cohort retention for the app, including counts of users active in every week so far."""
    return cohorts.weekly_cohorts(cohorts.user_weeks(read_events(spark, data_dir)))


def messenger_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute messenger adoption and time to first message for each weekly cohort of feed users."""
    return cohorts.messenger_uptake(cohorts.first_seen(read_events(spark, data_dir)))
