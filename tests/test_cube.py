"""Tests for loading and maintaining the cube and the first-seen table."""

from datetime import date, datetime
from pathlib import Path

import pytest

from feedpulse.functions.periods import DateRange
from feedpulse.operators.cube import normalize_and_deduplicate
from feedpulse.plans import cube, cube_sql, users, users_sql
from feedpulse.sources.schemas import CUBE
from feedpulse.sources.tables import SnapshotTable, SummaryTable
from tests.builders import cube_row, feed_row, message_row, write_tables
from tests.compare import assert_matches_sql, rows_of
from tests.failures import stopping

DAY = date(2022, 6, 26)
NOON = "2022-06-26 12:00"


def list_parquet_files(directory) -> set[Path]:
    return set(Path(directory).rglob("*.parquet"))


@pytest.fixture
def small_app(tmp_path):
    return write_tables(
        tmp_path / "data",
        feed_actions=[
            *(feed_row(NOON, 1, action) for action in ("view", "view", "like")),
            feed_row("2022-06-25 23:59:59", 1),
        ],
        message_actions=[
            *(message_row(NOON, 1, receiver) for receiver in (2, 2, 3)),
            message_row(NOON, 2, 1, os="Android"),
        ],
    )


def test_load_aggregates_both_logs_by_profile(spark, small_app):
    by_os_df = cube.daily_cube_load(spark, small_app).filter("dimension = 'os'")
    assert rows_of(by_os_df) == [
        (DAY, "os", "Android", 0, 0, 2, 1, 1, 1),
        (DAY, "os", "iOS", 2, 1, 1, 3, 1, 2),
        (DAY, "os", "unknown", 0, 0, 1, 0, 1, 0),
    ]


def test_reload_overwrites_partition_and_append_duplicates_rows(
    spark, small_app, tmp_path
):
    target = str(tmp_path / "it's a cube")
    cube.daily_cube_load(spark, small_app, DAY, target)
    previous_day_files = list_parquet_files(target)
    initial_rows = rows_of(cube.daily_cube_load(spark, small_app, target=target))
    assert (
        rows_of(
            cube.daily_cube_load(spark, small_app, target=target, table="reloaded_cube")
        )
        == initial_rows
    )
    assert previous_day_files <= list_parquet_files(target)
    assert spark.table("reloaded_cube").count() == len(initial_rows) + 3
    assert rows_of(
        cube.daily_cube_load(spark, small_app, target=target, append=True)
    ) == sorted(initial_rows * 2)


def test_load_resolves_location_from_table_name(spark, small_app, tmp_path):
    for run_date in (DAY, date(2022, 6, 27), DAY):
        cube.daily_cube_load(spark, small_app, run_date, table="named_cube")
    assert_matches_sql(
        spark.table("named_cube").select(*CUBE), cube_sql.WHOLE_CUBE, small_app
    )
    with pytest.raises(ValueError, match="not in"):
        cube.daily_cube_load(
            spark, small_app, target=str(tmp_path / "elsewhere"), table="named_cube"
        )


def test_load_with_profile_store_needs_only_recent_logs(
    spark, awkward_dir, recent_dir, tmp_path
):
    cube.daily_cube_load(
        spark, awkward_dir, date(2022, 6, 24), profile_store=str(tmp_path)
    )
    loaded_df = cube.daily_cube_load(spark, recent_dir, profile_store=str(tmp_path))
    assert_matches_sql(loaded_df, cube_sql.YESTERDAYS_CUBE, awkward_dir)


def test_profile_store_retains_inactive_users(spark, small_app, tmp_path):
    old_data_dir = write_tables(
        tmp_path / "old", feed_actions=[feed_row("2021-01-01", 3, os="Pager")]
    )
    cube.daily_cube_load(
        spark, old_data_dir, date(2021, 1, 2), profile_store=str(tmp_path / "profiles")
    )
    loaded_df = cube.daily_cube_load(
        spark, small_app, profile_store=str(tmp_path / "profiles")
    )
    assert (DAY, "os", "Pager", 0, 0, 1, 0, 1, 0) in rows_of(loaded_df)


def test_backfill_resumes_without_rewriting_committed_partitions(
    spark, awkward_dir, tmp_path
):
    target = str(tmp_path)
    with stopping(SummaryTable, "replace", on_call=2):
        cube.cube_backfill(spark, awkward_dir, target=target, days_per_commit=10)
    committed_files = list_parquet_files(target)
    assert len(committed_files) == 10
    assert_matches_sql(
        cube.cube_backfill(spark, awkward_dir, target=target),
        cube_sql.WHOLE_CUBE,
        awkward_dir,
    )
    assert committed_files <= list_parquet_files(target)


def test_date_range_backfill_uses_profiles_from_full_history(spark, awkward_dir):
    loaded_df = cube.cube_backfill(spark, awkward_dir, DateRange(DAY, DAY))
    assert_matches_sql(loaded_df, cube_sql.YESTERDAYS_CUBE, awkward_dir)


def test_late_upsert_overwrites_only_partitions_with_late_events(spark, tmp_path):
    on_time_row = feed_row("2022-06-01 10:00", 1, loaded_at=datetime(2022, 6, 2, 22))
    late_row = feed_row("2022-06-02 10:00", 1, loaded_at=datetime(2022, 6, 3, 22, 0, 1))
    history = [
        cube_row(day, "os", "Gone", 9)
        for day in ("2022-06-01", "2022-06-01", "2022-06-02")
    ]
    data_dir = write_tables(
        tmp_path / "data", feed_actions=[on_time_row, late_row], cube_history=history
    )
    target = str(tmp_path / "cube")
    with stopping(SummaryTable, "replace", on_call=2):
        cube.cube_late_upsert(spark, data_dir, target)
    for _ in range(2):
        upserted_df = cube.cube_late_upsert(spark, data_dir, target).filter(
            "dimension = 'os'"
        )
        assert rows_of(
            upserted_df.selectExpr("day(event_date)", "dimension_value", "views")
        ) == [
            (1, "Gone", 9),
            (1, "Gone", 9),
            (2, "iOS", 1),
        ]


def test_repair_keeps_top_ranked_duplicate_intact_and_is_idempotent(spark, tmp_path):
    history = [
        cube_row("2022-06-01", "age", "25.0", 5, 1),
        cube_row("2022-06-01", "age", "25", 4, 9),
        cube_row("2022-06-01", "age", "25.0\n", 1),
        cube_row("2022-06-01", "os", "11.0", 1),
    ]
    target = str(tmp_path / "cube")
    repaired_df = cube.cube_history_repair(
        spark, write_tables(tmp_path / "data", cube_history=history), target
    )
    assert rows_of(
        repaired_df.select("dimension_value", "views", "likes", "copies")
    ) == [
        ("11.0", 1, 0, 1),
        ("25", 5, 1, 2),
        ("25.0\n", 1, 0, 1),
    ]
    assert rows_of(
        normalize_and_deduplicate(
            cube.get_or_create_cube_table(spark, target).read()
        ).drop("copies")
    ) == rows_of(repaired_df.drop("copies"))


def test_repair_rejects_history_path_as_target(spark, tmp_path):
    with pytest.raises(ValueError, match="other than the history"):
        cube.cube_history_repair(
            spark, write_tables(tmp_path), f"file://{tmp_path}/cube_history.parquet/"
        )


def test_reconciliation_reports_first_failed_check_per_date(spark, tmp_path):
    def make_rows(day, *counters):
        return [
            cube_row(f"2022-06-0{day}", dimension, "1", *counters)
            for dimension in ("os", "gender", "age")
        ]

    history = [
        *make_rows(2, 1),
        *make_rows(2, 1),
        *make_rows(3, 1)[:2],
        *make_rows(4, 1, 0, 5, 6),
        *make_rows(5, 2),
        *make_rows(6, 1),
        *make_rows(7, 8),
    ]
    feed = [feed_row(f"2022-06-0{day}", 1) for day in range(1, 7)]
    reconciliation_df = cube.cube_reconciliation(
        spark, write_tables(tmp_path, cube_history=history, feed_actions=feed)
    )
    statuses = [
        status
        for _, status in rows_of(reconciliation_df.select("event_date", "status"))
    ]
    assert statuses == [
        "missing",
        "repeated",
        "incomplete",
        "unbalanced",
        "stale",
        "ok",
        "ok",
    ]


def test_first_seen_upsert_resumes_after_failure(spark, awkward_dir, tmp_path):
    with stopping(SnapshotTable, "commit", on_call=3):
        users.first_seen_upsert(spark, awkward_dir, str(tmp_path))
    resumed_df = users.first_seen_upsert(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(resumed_df, users_sql.FIRST_AND_LAST_DATES, awkward_dir)


def test_first_seen_upsert_backdates_using_only_new_rows(spark, tmp_path):
    target = str(tmp_path / "seen")
    users.first_seen_upsert(
        spark,
        write_tables(tmp_path / "old", feed_actions=[feed_row("2022-06-07", 1)]),
        target,
    )
    late_row = feed_row("2022-06-01", 1, loaded_at=datetime(2022, 6, 8))
    new_data_dir = write_tables(
        tmp_path / "new",
        feed_actions=[late_row],
        message_actions=[message_row("2022-06-14", 2, 1)],
    )
    first_date = date(2022, 6, 1)
    last_date = date(2022, 6, 7)
    message_date = date(2022, 6, 14)
    assert rows_of(users.first_seen_upsert(spark, new_data_dir, target)) == [
        (1, first_date, None, first_date, last_date),
        (2, None, message_date, message_date, message_date),
    ]
