"""Test that incremental jobs match a full recompute, regardless of how late rows arrive."""

from datetime import date, datetime

import pytest

from feedpulse.plans import cube, reports, users
from feedpulse.sources.ledger import ChangeTracker, LogState
from feedpulse.sources.logs import LOGS, log_table, read_events, read_log
from tests.builders import feed_row, message_row, write_tables
from tests.compare import rows_of

# Late-arriving events show that user 2 (a message receiver) and user 4 (apparently new) were active a month earlier.
LATE_ROWS = [
    feed_row("2022-05-27", user_id, os="Android", loaded_at=datetime(2022, 6, 27))
    for user_id in (2, 4)
]


@pytest.fixture
def ingest(spark, tmp_path):
    """Provide a function that appends a batch to the date-partitioned logs and returns their data directory."""

    def append_batch(batch_id, **tables):
        landing_dir = write_tables(tmp_path / batch_id, **tables)
        for log in LOGS:
            log_table(spark, f"{tmp_path}/logs", log).write_batch(
                read_log(spark, landing_dir, log), batch_id
            )
        return f"{tmp_path}/logs"

    return append_batch


@pytest.fixture
def data_dir(ingest):
    feed = [
        feed_row("2022-05-20", 3),
        feed_row("2022-05-27", 1),
        feed_row("2022-06-26", 4),
    ]
    messages = [message_row(day, 1, 2) for day in ("2022-05-20", "2022-06-26")]
    return ingest("first", feed_actions=feed, message_actions=messages)


def test_profile_store_includes_late_arriving_rows(spark, ingest, data_dir, tmp_path):
    def load_cube(**options):
        return rows_of(cube.daily_cube_load(spark, data_dir, **options))

    before = load_cube(profile_store=f"{tmp_path}/profiles")
    ingest("late", feed_actions=LATE_ROWS)
    assert before != load_cube(profile_store=f"{tmp_path}/profiles") == load_cube()


def test_first_seen_and_app_report_include_late_arriving_rows(
    spark, ingest, data_dir, tmp_path
):
    before = rows_of(users.first_seen_upsert(spark, data_dir, f"{tmp_path}/seen"))
    ingest("late", feed_actions=LATE_ROWS)
    report_df = reports.app_report(spark, data_dir, first_seen=f"{tmp_path}/seen")
    assert report_df.filter("metric = 'new_users'").first().value == 0
    assert rows_of(report_df) == rows_of(reports.app_report(spark, data_dir))
    after = rows_of(users.first_seen_upsert(spark, data_dir, f"{tmp_path}/seen"))
    assert before != after == rows_of(users.first_seen_upsert(spark, data_dir))


def test_change_tracker_selects_only_changed_partitions(
    spark, ingest, data_dir, tmp_path
):
    tracker = ChangeTracker(spark, f"{tmp_path}/table")
    tracker.record(LogState.of(spark, data_dir))
    ingest("late", feed_actions=LATE_ROWS)
    changed_df = read_events(spark, data_dir).filter(
        tracker.unseen(LogState.of(spark, data_dir))
    )
    assert rows_of(changed_df.select("event_date", "user_id")) == [
        (date(2022, 5, 27), user_id) for user_id in (1, 2, 4)
    ]
