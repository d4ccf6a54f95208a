"""Tests for event sequence jobs on hand-computed cases, including with every user treated as a hot key."""

from datetime import datetime, timedelta

import pytest

from feedpulse.operators import timelines
from feedpulse.plans import sequences
from feedpulse.sources.schemas import ATTRIBUTES
from tests.builders import feed_row, message_row, write_tables
from tests.compare import rows_of


def test_like_is_attributed_to_latest_view_at_or_before_it(spark, tmp_path):
    actions = [
        ("09:00", "like"),
        ("10:00", "view"),
        ("10:00", "like"),
        ("11:00", "view"),
        ("11:00:01.9", "like"),
    ]
    feed = [feed_row(f"2022-06-01 {time}", 1, action) for time, action in actions] + [
        feed_row("2022-06-02", 2, "like")
    ]
    likes_df = sequences.like_attribution(
        spark, write_tables(tmp_path, feed_actions=feed)
    )
    expected = [
        (None, "viewed_later"),
        (0, "matched"),
        (1, "matched"),
        (None, "never_viewed"),
    ]
    assert [row[-2:] for row in rows_of(likes_df)] == expected


def test_reply_time_is_measured_between_starts_of_consecutive_turns(spark, tmp_path):
    events = [
        ("00", 1, 2),
        ("05", 1, 2),
        ("10", 2, 1),
        ("40", 1, 2),
        ("41", 1, 1),
        ("42", 2, None),
    ]
    messages = [
        message_row(f"2022-06-01 10:00:{second}", sender, receiver)
        for second, sender, receiver in events
    ]
    (daily_stats,) = rows_of(
        sequences.message_reply_times(
            spark, write_tables(tmp_path, message_actions=messages)
        )
    )
    assert daily_stats[1:] == pytest.approx((3, 2, 2 / 3, 20, 28))


def test_profile_history_ignores_null_updates_and_is_idempotent(spark, tmp_path):
    feed = [
        feed_row(f"2022-06-0{day}", 1, os=os)
        for day, os in [(1, None), (2, "a"), (3, None), (4, "a"), (4, "b")]
    ]
    data_dir = write_tables(tmp_path / "data", feed_actions=feed)
    for _ in range(2):
        history_df = sequences.profile_history(spark, data_dir, str(tmp_path))
    actual = history_df.selectExpr("version", "day(valid_from)", "day(valid_to)", "os")
    assert rows_of(actual) == [(1, 1, 2, None), (2, 2, 4, "a"), (3, 4, None, "b")]


def skewed_feed():
    """Build 3,000 rows: 300 for user 0 and 30 per other user. Every tenth row is a like of the post just viewed."""
    users = [0] * 300 + [user for user in range(1, 91) for _ in range(30)]
    return [
        feed_row(
            datetime(2022, 6, 1) + timedelta(minutes=n),
            user,
            "like" if n % 10 == 9 else "view",
            post_id=n // 2,
        )
        for n, user in enumerate(users)
    ]


@pytest.mark.parametrize("busy_rows", [3, 1000])
def test_profile_history_handles_duplicates_missing_values_and_null_timestamps(
    spark, tmp_path, monkeypatch, busy_rows
):
    monkeypatch.setattr(timelines, "BUSY_ROWS", busy_rows)
    feed_events = [
        (None, "a"),
        ("1970-01-01", "a"),
        ("2022-06-02", ""),
        ("2022-06-03", None),
        ("2022-06-04", "a"),
    ]
    feed = [
        feed_row(ts, user, os=os) for user in (1, None) for ts, os in feed_events
    ] * 2
    null_attrs = dict.fromkeys(ATTRIBUTES)
    msg_events = [
        (None, None),
        ("2022-06-05", None),
        ("2022-06-06", "a"),
        ("2022-06-07", None),
        ("2022-06-08", "a"),
    ]
    messages = [
        message_row(ts, 1, None, **{**null_attrs, "os": os}) for ts, os in msg_events
    ]
    messages += [message_row("2022-06-05", 2, None, **null_attrs)] * 2
    history_df = sequences.profile_history(
        spark, write_tables(tmp_path, feed_actions=feed, message_actions=messages)
    )
    actual = history_df.selectExpr(
        "log_name", "user_id", "version", "day(valid_from)", "day(valid_to)", "os"
    )
    versions = [(1, None, 2, "a"), (2, 2, 4, ""), (3, 4, None, "a")]
    assert rows_of(actual) == [
        *(("feed", user, *version) for user in (1, None) for version in versions),
        ("messages", 1, 1, None, 6, None),
        ("messages", 1, 2, 6, None, "a"),
        ("messages", 2, 1, 5, None, None),
    ]


@pytest.mark.parametrize("busy_rows", [4, 1000])
def test_like_attribution_handles_duplicates_and_nulls(
    spark, tmp_path, monkeypatch, busy_rows
):
    monkeypatch.setattr(timelines, "BUSY_ROWS", busy_rows)
    events = [
        (1, "like", 1),
        (2, "view", 1),
        (3, None, 1),
        (4, "like", 1),
        (5, "like", 2),
        (6, "like", None),
    ]
    feed = [
        feed_row(datetime(2022, 6, 1, hour), user, action, post_id=post)
        for user in (1, None)
        for hour, action, post in events
    ]
    likes_df = sequences.like_attribution(
        spark, write_tables(tmp_path, feed_actions=feed * 2)
    )
    expected = [
        (1, 2, 7200, "matched"),
        (1, 2, None, "viewed_later"),
        (2, 2, None, "never_viewed"),
    ]
    assert rows_of(likes_df.drop("like_ts", "view_ts")) == [
        (user, *like) for user in (1, None) for like in expected
    ]
