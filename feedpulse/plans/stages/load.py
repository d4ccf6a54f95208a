"""Stages of the nightly cube load."""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.functions.measures import totals
from feedpulse.functions.periods import DAY, DateRange
from feedpulse.operators import cube
from feedpulse.operators.profiles import get_current_profiles
from feedpulse.plans.cube import get_or_create_cube_table, daily_cube_load
from feedpulse.plans.defaults import RUN_DATE
from feedpulse.plans.users import message_user_daily, user_day_facts
from feedpulse.scratch import materialize, new_scratch_path
from feedpulse.sources.logs import read_events, read_feed, read_messages
from feedpulse.sources.schemas import COUNTERS, CUBE, PROFILE


def yesterdays_feed(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the feed events for the day before ``run_date``."""
    return read_feed(spark, data_dir).filter(DateRange.before(run_date).covers())


def feed_user_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views and likes per user and day, with the profile from the user's latest event that day."""
    return cube.feed_user_days(read_feed(spark, data_dir)).select(
        "event_date", "user_id", *PROFILE, "views", "likes"
    )


def messages_sent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages and distinct receivers per sender and day."""
    by_sender = cube.count_messages_by_pair(read_messages(spark, data_dir)).groupBy(
        "event_date", "user_id"
    )
    return by_sender.agg(
        F.sum("messages").alias("messages_sent"),
        F.count("receiver_id").alias("users_sent"),
    )


def messages_received(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages and distinct senders per receiver and day."""
    pair_counts = cube.count_messages_by_pair(
        read_messages(spark, data_dir).filter("receiver_id IS NOT NULL")
    )
    by_receiver = pair_counts.groupBy(
        "event_date", F.col("receiver_id").alias("user_id")
    )
    return by_receiver.agg(
        F.sum("messages").alias("messages_received"),
        F.count("*").alias("users_received"),
    )


def message_participants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct users who sent or received a message on each day."""
    users = read_messages(spark, data_dir).selectExpr(
        "event_date", "explode(array(user_id, receiver_id)) AS user_id"
    )
    return users.filter("user_id IS NOT NULL").distinct()


def yesterdays_message_counts(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return sent and received message counts per participant for the day before ``run_date``."""
    return (
        message_user_daily(spark, data_dir)
        .filter(DateRange.before(run_date).covers())
        .drop("event_date")
    )


def profile_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's distinct profiles across both logs."""
    return read_events(spark, data_dir).select("user_id", *PROFILE).distinct()


def participant_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each day's message participants to their current profiles, derived from the full history."""
    profiles = get_current_profiles(read_events(spark, data_dir))
    return message_participants(spark, data_dir).join(profiles, "user_id", "left")


def filled_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill nulls in each feed user-day's profile from the current profile; ``was_filled`` flags changed rows."""
    user_days = feed_user_daily(spark, data_dir).withColumn("own", F.struct(*PROFILE))
    filled = cube.fill_profiles(
        user_days, get_current_profiles(read_events(spark, data_dir))
    )
    return filled.select(
        "event_date",
        "user_id",
        *PROFILE,
        (F.struct(*PROFILE) != F.col("own")).alias("was_filled"),
    )


def yesterdays_facts(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Aggregate feed and message activity for the day before ``run_date`` into one row per user."""
    feed = read_feed(spark, data_dir)
    messages = read_messages(spark, data_dir)
    return cube.user_days(feed, messages, DateRange.before(run_date).covers())


def attribute_totals(
    spark: SparkSession, data_dir: str, attribute: str = "os"
) -> DataFrame:
    """Sum the six counters by date and ``attribute``, keeping null distinct from the string ``unknown``."""
    return (
        user_day_facts(spark, data_dir)
        .groupBy("event_date", attribute)
        .agg(*totals(*COUNTERS))
    )


def cube_dimension(
    spark: SparkSession, data_dir: str, attribute: str = "age"
) -> DataFrame:
    """Build a single dimension of the cube, using the cube schema."""
    return cube.activity_cube(user_day_facts(spark, data_dir), [attribute])


def whole_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cube for all dimensions and dates, as a backfill would."""
    return cube.activity_cube(user_day_facts(spark, data_dir))


def yesterdays_cube(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Build the cube rows that the load on ``run_date`` would write."""
    return cube.activity_cube(yesterdays_facts(spark, data_dir, run_date))


def trial_catalog_load(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Smoke test the cluster's catalog by loading one day into a new table and reading it back by name."""
    table_name = f"trial_cube_{uuid.uuid4().hex}"
    try:
        daily_cube_load(
            spark, data_dir, run_date, new_scratch_path(spark, "cube"), table_name
        )
        return materialize(spark.table(table_name).select(*CUBE))
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def trial_append(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Append two consecutive days to a new table, as two nightly runs would, and read it back."""
    cube_table = get_or_create_cube_table(spark)
    for load_date in (run_date - DAY, run_date):
        daily_cube_load(spark, data_dir, load_date, cube_table.path, append=True)
    return cube_table.read()
