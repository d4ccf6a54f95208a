"""Load and maintain the activity cube: daily counters by OS, gender and age.

The cube table is identified by its path (``target``), its catalog name (``table``), or both.
If neither is given, the job creates a new table in the shared scratch directory.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from feedpulse.functions.periods import DateRange, on_dates
from feedpulse.operators import cube
from feedpulse.operators.profiles import (
    OBSERVED_PROFILE_SCHEMA,
    get_current_profiles,
    merge_shown_profiles,
    resolve_profiles,
    get_observed_profiles,
)
from feedpulse.plans.defaults import RUN_DATE
from feedpulse.scratch import materialize, new_scratch_path
from feedpulse.sources import files, schemas
from feedpulse.sources.database import Database
from feedpulse.sources.ledger import ChangeTracker, LogState
from feedpulse.sources.logs import (
    combine_logs,
    read_cube_history,
    read_events,
    read_feed,
    read_messages,
    table_path,
)
from feedpulse.sources.tables import SnapshotTable, SummaryTable, collect_distinct_dates

# The nightly load of a date runs at 22:00 on the following day.
LOAD_DELAY = timedelta(days=1, hours=22)


def get_or_create_cube_table(
    spark: SparkSession, target: str | None = None, table: str | None = None
) -> SummaryTable:
    """Return the nine-column cube table, creating it if it does not exist."""
    path = target or (None if table else new_scratch_path(spark, "cube"))
    return SummaryTable.open(spark, schemas.CUBE, path, table)


def daily_cube_load(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    target: str | None = None,
    table: str | None = None,
    append: bool = False,
    profile_store: str | None = None,
    database_url: str | None = None,
    database_table: str = "activity_cube",
    database_options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Load the cube for the day before ``run_date`` and return that day's stored rows.

    Existing rows for the date are overwritten unless ``append`` is set. Profiles are built from the full
    history. If a ``profile_store`` directory is given, they are persisted there and later runs read only
    the dates with new rows, however old those dates are. If a JDBC ``database_url`` is given, the rows
    are also inserted into ``database_table``, unless it already contains the date.
    """
    load_range = DateRange.before(run_date)
    cube_table = get_or_create_cube_table(spark, target, table)
    feed = read_feed(spark, data_dir)
    messages = read_messages(spark, data_dir)
    profiles = (
        _refresh_stored_profiles(spark, data_dir, profile_store)
        if profile_store
        else None
    )
    cube_rows = cube.activity_cube(
        cube.user_days(feed, messages, load_range.covers(), profiles)
    )
    if append:
        cube_table.append(cube_rows)
    else:
        cube_table.replace(cube_rows)
    loaded_rows = cube_table.read(load_range.days())
    if database_url:
        Database(spark, database_url, database_options or {}).add_missing_dates(
            loaded_rows, database_table, load_range
        )
    return loaded_rows


def cube_backfill(
    spark: SparkSession,
    data_dir: str,
    dates: DateRange | None = None,
    target: str | None = None,
    table: str | None = None,
    days_per_commit: int = 60,
) -> DataFrame:
    """Backfill log dates missing from the cube, optionally limited to ``dates``, and return the stored table.

    Whole dates are committed in batches of ``days_per_commit``, so a restart resumes from the last commit.
    """
    cube_table = get_or_create_cube_table(spark, target, table)
    feed = read_feed(spark, data_dir)
    messages = read_messages(spark, data_dir)
    events = combine_logs(feed, messages)
    missing_dates = sorted(
        collect_distinct_dates(events.filter(dates.covers()) if dates else events)
        - cube_table.dates()
    )
    if missing_dates:
        profiles = materialize(get_current_profiles(events))
        for start in range(0, len(missing_dates), days_per_commit):
            batch_filter = on_dates(missing_dates[start : start + days_per_commit])
            cube_table.replace(
                cube.activity_cube(
                    cube.user_days(feed, messages, batch_filter, profiles)
                )
            )
    return cube_table.read()


def cube_late_upsert(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    table: str | None = None,
) -> DataFrame:
    """Recompute the dates that received events after their nightly load, and return the stored table.

    The target is seeded from ``cube_history``; dates without late-arriving events are left unchanged.
    """
    cube_table = get_or_create_cube_table(spark, target, table)
    cube_table.replace(
        read_cube_history(spark, data_dir).filter(~on_dates(cube_table.dates()))
    )
    feed = read_feed(spark, data_dir)
    messages = read_messages(spark, data_dir)
    stale_dates = collect_distinct_dates(
        cube.find_late_events(combine_logs(feed, messages), LOAD_DELAY)
    )
    cube_table.replace(
        cube.activity_cube(cube.user_days(feed, messages, on_dates(stale_dates)))
    )
    return cube_table.read()


def cube_history_repair(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    table: str | None = None,
) -> DataFrame:
    """Normalize float labels in ``cube_history``, deduplicate by key and store the result.

    Each returned row has its key's original row count in ``copies``. The result is written to a separate
    table and the history is never modified, so an interrupted run loses no data.
    """
    if target and files.qualify_path(spark, target) == files.qualify_path(
        spark, table_path(data_dir, "cube_history")
    ):
        raise ValueError("the repaired cube needs a folder other than the history's")
    repaired = materialize(
        cube.normalize_and_deduplicate(read_cube_history(spark, data_dir))
    )
    get_or_create_cube_table(spark, target, table).replace(repaired)
    return repaired


def cube_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each date of ``cube_history`` against its invariants and the feed to find dates that need reloading."""
    return cube.reconcile(
        read_cube_history(spark, data_dir), read_feed(spark, data_dir)
    )


def _refresh_stored_profiles(
    spark: SparkSession, data_dir: str, folder: str
) -> DataFrame:
    """Incrementally update the profiles in ``folder`` from the dates that have changed since the last run."""
    profile_table = SnapshotTable(spark, folder, OBSERVED_PROFILE_SCHEMA)
    tracker = ChangeTracker(spark, folder)
    state = LogState.of(spark, data_dir)
    profile_updates = get_observed_profiles(
        read_events(spark, data_dir).filter(tracker.unseen(state))
    )
    profile_table.commit(
        merge_shown_profiles(profile_table.read().unionByName(profile_updates)),
        state.name,
    )
    tracker.record(state)
    return resolve_profiles(profile_table.read())
