"""Tests for date handling, rounding, snapshot tables, scratch paths and the CLI."""

from datetime import date, datetime, timedelta, timezone
from fractions import Fraction
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from feedpulse import cli
from feedpulse.concurrency import run_concurrently
from feedpulse.functions.measures import rounded_ratio
from feedpulse.functions.periods import (
    DateRange,
    build_date_ranges,
    floor_to_slot,
    slot_start,
    time_label,
)
from feedpulse.operators.units import Pair
from feedpulse.scratch import new_scratch_path, get_checkpoint_dir
from feedpulse.sources import files
from feedpulse.sources.logs import MESSAGES
from feedpulse.sources.tables import SnapshotTable
from tests.compare import rows_of
from tests.failures import stopping


def test_ratios_round_half_to_even_exactly(spark):
    counts_df = spark.range(4001).selectExpr(
        "id AS likes", "explode(array(16, 80, 400, 2000)) AS views"
    )
    for likes, views, ctr in rows_of(
        counts_df.withColumn("ctr", rounded_ratio(F.col("likes"), F.col("views"), 3))
    ):
        assert ctr == float(round(Fraction(likes, views), 3))


def test_groups_consecutive_dates_into_bounded_ranges():
    days = [date(2022, 6, day) for day in (9, 1, 2, 3, 4, 5, 5)]
    assert list(map(str, build_date_ranges(days, 3))) == [
        "2022-06-01..2022-06-03",
        "2022-06-04..2022-06-05",
        "2022-06-09..2022-06-09",
    ]
    with pytest.raises(ValueError, match="before it starts"):
        DateRange.parse("2022-06-02..2022-06-01")


def test_timezone_aware_run_time_is_converted_to_utc():
    assert floor_to_slot(
        datetime(2022, 6, 27, 22, 7, tzinfo=timezone(timedelta(hours=3)))
    ) == datetime(2022, 6, 27, 19)


def test_timestamp_in_session_timezone_dst_gap_is_not_shifted(spark, configure):
    configure("spark.sql.session.timeZone", "Europe/Berlin")
    timestamp_df = spark.sql("SELECT TIMESTAMP_NTZ '2022-03-27 02:29:59.5' AS ts")
    labelled_df = timestamp_df.select(slot_start(), time_label("ts"))
    assert rows_of(labelled_df) == [(datetime(2022, 3, 27, 2, 15), "27.03.2022 02:29")]


def test_failed_commit_leaves_snapshot_unchanged(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), {"id": "bigint"})
    assert (table.last_batch(), rows_of(table.read())) == (None, [])
    for batch_id in range(11):
        table.commit(
            table.read().union(spark.range(batch_id, batch_id + 1)).coalesce(1),
            f"batch_{batch_id}",
        )
    with stopping(files, "put_marker", on_call=1):
        table.commit(spark.range(0), "lost")
    assert (table.last_batch(), table.read().count()) == ("batch_10", 11)


def test_scratch_paths_use_configured_checkpoint_dir():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: "hdfs:///shared/checkpoints"
    )
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    first_path, second_path = (new_scratch_path(session, "trial") for _ in range(2))
    assert first_path != second_path and first_path.startswith("hdfs:///shared/trial-")


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_concurrent_actions_preserve_result_order_and_propagate_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(5).count) == [3, 5]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)


def test_cli_parses_each_option_type():
    parse_args = cli.build_parser(datetime(2030, 1, 2, 3, 4)).parse_args
    assert parse_args(["daily_cube_load", "data"]).run_date == date(2030, 1, 2)
    assert parse_args(["daily_cube_load", "data", "--append"]).append
    options = ["--dates", "2022-01-01..2022-01-02", "--pairs", "0:1", "2:3"]
    report_args = parse_args(["linearized_experiment_report", "data", *options])
    assert (len(report_args.dates.days()), report_args.pairs) == (
        2,
        [Pair(0, 1), Pair(2, 3)],
    )
    stream_args = parse_args(
        ["stream_exports", "inbox", "--log", "messages", "--every", "15"]
    )
    assert (stream_args.log, stream_args.every) == (MESSAGES, timedelta(minutes=15))
    assert parse_args(
        ["log_sql_query", "data", "--parameters", "text=a=b"]
    ).parameters == {"text": "a=b"}


def test_cli_runs_job_and_saves_result(spark, sample_dir, tmp_path):
    output_path = str(tmp_path / "result")
    date_args = ["--parameters", "first_date=2022-06-26", "last_date=2022-06-26"]
    cli.main(["log_sql_query", sample_dir, *date_args, "--save", output_path], spark)
    cli.main(
        [
            "feed_report",
            sample_dir,
            "--run-date",
            "2022-06-27",
            "--output",
            str(tmp_path),
        ],
        spark,
    )
    views = spark.read.parquet(output_path).selectExpr("sum(views)").first()[0]
    assert (f"Views: {views}",) in rows_of(
        spark.read.text(f"{tmp_path}/run_date=2022-06-27/feed_digest")
    )
