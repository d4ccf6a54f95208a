"""Tables at user, user-day or session grain."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.functions.periods import date_literal, period_start
from feedpulse.operators import cohorts, cube
from feedpulse.operators.contacts import find_contact_components
from feedpulse.operators.profiles import (
    aggregate_activity_with_profiles,
    build_user_directory,
)
from feedpulse.operators.sessions import SESSION_GAP, sessionize
from feedpulse.scratch import new_scratch_path
from feedpulse.sources.ledger import ChangeTracker, LogState
from feedpulse.sources.logs import read_events, read_feed, read_messages
from feedpulse.sources.tables import DatedTable, SnapshotTable

SEGMENT_ATTRIBUTES = ("os", "gender", "country", "source")


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's profile and distinct profile count. Feed values take precedence over messenger values."""
    return build_user_directory(read_events(spark, data_dir))


def message_user_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages sent and received, and distinct receivers and senders, per participant and day."""
    daily = cube.message_user_days(
        cube.count_messages_by_pair(read_messages(spark, data_dir))
    )
    return daily.select(
        "event_date",
        "user_id",
        "messages_sent",
        "users_sent",
        "messages_received",
        "users_received",
    )


def user_day_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cube's fact table: six counters and one profile per user and day."""
    return cube.user_days(read_feed(spark, data_dir), read_messages(spark, data_dir))


def user_day_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views, likes and messages sent per feed user-day, with segment attributes from its latest event."""
    user_days = aggregate_activity_with_profiles(
        read_feed(spark, data_dir), cube.USER_DAY_KEYS, SEGMENT_ATTRIBUTES
    )
    sent_counts = (
        read_messages(spark, data_dir)
        .groupBy(*cube.USER_DAY_KEYS)
        .agg(F.count("*").alias("messages"))
    )
    joined = user_days.join(sent_counts, cube.USER_DAY_KEYS, "left").fillna(
        0, "messages"
    )
    return joined.select(
        "event_date", "user_id", *SEGMENT_ATTRIBUTES, "views", "likes", "messages"
    )


def first_seen_table(spark: SparkSession, folder: str) -> SnapshotTable:
    return SnapshotTable(spark, folder, cohorts.FIRST_SEEN_SCHEMA)


def first_seen_upsert(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert each user's first and last active dates into ``target``, in batches by ingestion week.

    Incremental runs read only the dates with new rows, however late those arrive. After an interruption, a run
    also skips the weeks already committed, unless the logs have changed. The upsert is idempotent.
    """
    target = target or new_scratch_path(spark, "first-seen")
    table = first_seen_table(spark, target)
    tracker = ChangeTracker(spark, target)
    state = LogState.of(spark, data_dir)
    events = read_events(spark, data_dir).filter(tracker.unseen(state))
    load_week = period_start("week", F.to_date("loaded_at"))
    committed_state_name, _, committed_week = (table.last_batch() or "").partition("-")
    if committed_state_name == state.name:
        events = events.filter(
            load_week > date_literal(date.fromisoformat(committed_week))
        )
    # Stage all batches in a single pass over the logs, with one partition per week.
    batches = DatedTable(
        spark, new_scratch_path(spark, "weeks"), cohorts.FIRST_SEEN_SCHEMA
    )
    batches.replace(
        cohorts.first_seen(events, load_week.alias("monday")).withColumnRenamed(
            "monday", "event_date"
        )
    )
    for week_start in sorted(batches.dates()):
        table.commit(
            cohorts.merge_first_seen(table.read(), batches.read([week_start])),
            f"{state.name}-{week_start}",
        )
    tracker.record(state)
    return table.read()


def feed_sessions(
    spark: SparkSession, data_dir: str, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Return each feed session's time range and activity counts. Inactivity longer than ``gap`` ends a session."""
    return sessionize(read_feed(spark, data_dir), gap)


def contact_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components in the graph of users who have messaged each other in both directions."""
    return find_contact_components(read_messages(spark, data_dir))
