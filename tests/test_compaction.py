"""Tests for compacting incoming files into date-partitioned logs."""

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from feedpulse.operators.quality import compute_daily_log_stats
from feedpulse.sources.compaction import Compactor
from feedpulse.sources.logs import FEED, read_events, read_feed
from feedpulse.sources.tables import DatedTable, SnapshotTable
from tests.builders import arrow_table, append_file, feed_row, message_row, write_tables
from tests.compare import rows_of
from tests.failures import stopping


@pytest.mark.parametrize(
    "stop",
    [
        (SnapshotTable, "commit"),
        (DatedTable, "_write"),
        (DatedTable, "_update_catalog"),
    ],
)
def test_retry_after_failure_does_not_lose_or_duplicate_rows(spark, tmp_path, stop):
    landing_dir = f"{tmp_path}/feed_actions.parquet"
    target = tmp_path / "logs"
    compactor = Compactor(spark, str(target), FEED)
    append_file(
        tmp_path, "feed_actions", [feed_row("2022-06-01", 1), feed_row("2022-06-02", 1)]
    )
    compactor.take_in(landing_dir)
    unchanged_files = set(target.glob("*/event_date=2022-06-01/*/*.parquet"))
    append_file(
        tmp_path,
        "feed_actions",
        [feed_row("2022-06-02", 1), feed_row("2022-06-03", 2, os=None)],
    )
    with stopping(*stop, on_call=1):
        compactor.take_in(landing_dir)
    compactor.take_in(landing_dir)
    assert rows_of(read_feed(spark, str(target))) == rows_of(
        read_feed(spark, str(tmp_path))
    )
    output_files = set(target.glob("*/event_date=*/*/*.parquet"))
    assert set() < unchanged_files < output_files and len(output_files) == 3


def test_invalid_file_aborts_entire_batch(spark, tmp_path):
    landing_dir = tmp_path / "feed_actions.parquet"
    target = tmp_path / "logs"
    append_file(tmp_path, "feed_actions", [feed_row("2022-06-01", 1)])
    # Synthetic input file with no event timestamp column.
    pq.write_table(
        arrow_table("feed_actions", [feed_row("2022-06-01", 2)]).drop_columns("ts"),
        landing_dir / "bad.parquet",
    )
    with pytest.raises(Exception, match="has no event time"):
        Compactor(spark, str(target), FEED).take_in(str(landing_dir))
    assert not target.exists()


def test_daily_stats_exclude_null_values_and_undated_rows(spark, tmp_path):
    first_ts = datetime(2022, 6, 1, 9)
    last_ts = datetime(2022, 6, 1, 10)
    null_row = feed_row(first_ts, None, None, post_id=None, os=None, loaded_at=None)
    feed = [
        null_row,
        null_row,
        feed_row(last_ts, 1),
        feed_row(last_ts, 1, loaded_at=datetime(2022, 6, 3)),
        {**null_row, "ts": None},
    ]
    data_dir = write_tables(
        tmp_path, feed_actions=feed, message_actions=[message_row(last_ts, 1, None)]
    )
    assert rows_of(compute_daily_log_stats(read_events(spark, data_dir))) == [
        ("feed", date(2022, 6, 1), 4, 3, 1, 1, 2, first_ts, last_ts),
        ("messages", date(2022, 6, 1), 1, 1, 1, 0, 1, last_ts, last_ts),
    ]
