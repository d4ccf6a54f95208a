"""Tests for report output, using logs small enough to verify by hand."""

from datetime import date
from pathlib import Path

import pytest

from feedpulse.plans import reports, retention, users
from tests.builders import feed_row, message_row, write_tables
from tests.compare import rows_of


def read_single_file(output_dir: Path) -> list[str]:
    (path,) = output_dir.glob("part-*")
    return path.read_text().splitlines()


@pytest.fixture
def two_days(tmp_path):
    """Write logs where users 1 and 2 are new on June 25; on June 26, user 3 is new and user 1 sends a first message."""
    user3_events = [feed_row("2022-06-26", 3, post_id=post) for post in (8, 9, 9)] + [
        feed_row("2022-06-26", 3, "like")
    ]
    return write_tables(
        tmp_path / "data",
        feed_actions=[
            feed_row("2022-06-25", 1),
            feed_row("2022-06-25", 2),
            *user3_events,
            feed_row("2022-06-27", 4),
        ],
        message_actions=[message_row("2022-06-26", 1, 2)],
    )


def test_feed_report_writes_digest_and_series_idempotently(spark, two_days, tmp_path):
    reports.feed_report(spark, two_days, date(2022, 6, 25), str(tmp_path))
    for _ in range(2):
        reports.feed_report(spark, two_days, output=str(tmp_path))
    assert read_single_file(tmp_path / "run_date=2022-06-25/feed_digest") == [
        "The feed had no activity yesterday."
    ]
    assert read_single_file(tmp_path / "run_date=2022-06-27/feed_digest") == [
        "Feed report for 26.06",
        "Active users: 1",
        "Views: 3",
        "Likes: 1",
        "CTR: 33.33%",
    ]
    assert read_single_file(tmp_path / "run_date=2022-06-27/feed_series") == [
        "event_date|label|dau|views|likes|ctr_pct",
        "2022-06-25|25.06|2|2|0|0.0",
        "2022-06-26|26.06|1|3|1|33.33",
    ]


def test_app_report_writes_digest_seven_day_series_and_top_posts(
    spark, two_days, tmp_path
):
    for _ in range(2):
        reports.app_report(spark, two_days, output=str(tmp_path))
    run_dir = tmp_path / "run_date=2022-06-27"
    assert read_single_file(run_dir / "app_digest") == [
        "App report for 26.06",
        "",
        "Audience",
        "Active users: 1; down 1 (50.00%) from the day before",
        "New users: 2; up 0 (0.00%) from the day before",
        "Day-1 retention: 50.00% (1 retained); no comparison with the day before",
        "",
        "Events",
        "Views: 3; up 1 (50.00%) from the day before",
        "Likes: 1; up 1 (n/a) from the day before",
        "Messages: 0; up 0 (n/a) from the day before",
    ]
    assert read_single_file(run_dir / "top_posts") == [
        "post_id|views|likes",
        "9|2|0",
        "8|1|0",
        "1|0|1",
    ]
    assert len(read_single_file(run_dir / "app_series")) == 1 + 7


def test_report_with_first_seen_table_matches_full_history(
    spark, awkward_dir, recent_dir, tmp_path
):
    def run_report(data_dir, **options):
        return rows_of(
            reports.app_report(spark, data_dir, date(2022, 6, 21), **options)
        )

    users.first_seen_upsert(spark, awkward_dir, str(tmp_path))
    assert (
        run_report(recent_dir, first_seen=str(tmp_path))
        == run_report(awkward_dir)
        != run_report(recent_dir)
    )


def test_retention_is_zero_with_no_active_users_yesterday(spark, tmp_path):
    report_df = reports.app_report(
        spark, write_tables(tmp_path, feed_actions=[feed_row("2022-06-25", 1)])
    )
    assert report_df.filter("metric = 'retention'").first().value == 0


def test_first_message_counts_existing_user_as_new_only_in_per_log_scope(
    spark, two_days
):
    retention_df = (
        retention.day1_retention(spark, two_days)
        .filter("event_date = '2022-06-26'")
        .drop("event_date")
    )
    assert rows_of(retention_df) == [("global", 1, 1, 0.5), ("per_log", 2, 1, 0.5)]


def test_each_date_partition_lists_top_posts_in_rank_order(
    spark, awkward_dir, tmp_path
):
    reports.daily_top_posts(spark, awkward_dir, size=3, output=str(tmp_path))
    ranking = rows_of(reports.daily_top_posts(spark, awkward_dir, output=str(tmp_path)))
    for day in {row[0] for row in ranking}:
        lines = [
            f"{post}|{views}|{likes}"
            for event_date, _, post, views, likes in ranking
            if event_date == day
        ]
        assert read_single_file(tmp_path / f"event_date={day}") == [
            "post_id|views|likes",
            *lines,
        ]
