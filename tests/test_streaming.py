"""Check that streaming results match the reference SQL over the full logs, regardless of batching and restarts."""

import random
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from feedpulse.functions.periods import SLOT
from feedpulse.operators.activity import merge_counts
from feedpulse.plans import cube_sql, monitoring_sql, reports_sql
from feedpulse.sources import schemas
from feedpulse.sources.tables import DatedTable, SnapshotTable, SummaryTable
from feedpulse.streaming import (
    alerts,
    alerts_sql,
    cube,
    dashboards,
    experiments,
    experiments_sql,
    exports,
    retention,
    retention_sql,
    tally,
)
from tests.builders import (
    arrow_table,
    edge_case_tables,
    append_file,
    experiment_row,
    export_line,
    feed_row,
    message_row,
)
from tests.compare import assert_matches_sql, rows_of
from tests.failures import stopping
from tests.work import measured_work

LOG_TABLES = ("feed_actions", "message_actions")

# Maps each stream to its reference SQL and the write call that completes its second micro-batch.
ORDER_INDEPENDENT_STREAMS = {
    dashboards.stream_feed_kpis: (
        reports_sql.FEED_DAILY_KPIS,
        SummaryTable,
        "replace",
        2,
    ),
    dashboards.stream_top_posts: (
        reports_sql.DAILY_TOP_POSTS,
        SummaryTable,
        "replace",
        2,
    ),
    dashboards.stream_slot_metrics: (
        monitoring_sql.SLOT_METRICS,
        SummaryTable,
        "replace",
        2,
    ),
    cube.stream_daily_cube: (cube_sql.WHOLE_CUBE, SummaryTable, "replace", 2),
    retention.stream_new_user_retention: (
        retention_sql.COHORT_RETENTION,
        SnapshotTable,
        "commit",
        2,
    ),
    experiments.stream_experiment_monitor: (
        experiments_sql.EXPERIMENT_RESULTS,
        SnapshotTable,
        "commit",
        4,
    ),
}
STREAMS = {
    **{stream: sql for stream, (sql, *_) in ORDER_INDEPENDENT_STREAMS.items()},
    alerts.stream_anomaly_alerts: alerts_sql.ALERTS_AT_CLOSE,
}


def name_of(stream):
    return stream.__name__


def append_logs(data_dir, feed=(), messages=()):
    append_file(data_dir, "feed_actions", feed)
    append_file(data_dir, "message_actions", messages)


@pytest.mark.parametrize("stream", STREAMS, ids=name_of)
def test_stream_matches_sql(spark, sample_dir, empty_dir, stream):
    for data_dir in (sample_dir, empty_dir):
        assert_matches_sql(stream(spark, data_dir), STREAMS[stream], data_dir)


@pytest.mark.parametrize("stream", ORDER_INDEPENDENT_STREAMS, ids=name_of)
def test_stream_matches_sql_after_late_data_and_batch_replay(
    spark, tmp_path, monkeypatch, stream
):
    monkeypatch.setattr(tally, "RECENT_BATCHES", 2)
    sql, *failure_point = ORDER_INDEPENDENT_STREAMS[stream]
    tables = edge_case_tables()
    rng = random.Random(1)
    data_dir = tmp_path / "data"
    append_file(data_dir, "experiments", tables["experiments"])
    for name in LOG_TABLES:
        # Deliver the history out of order (middle third first, earliest last), with a few rows in random batches.
        batches = [[], [], []]
        for index, row in enumerate(tables[name]):
            batches[
                (
                    rng.randrange(3)
                    if rng.random() < 0.002
                    else 3 * index // len(tables[name]) - 1
                )
            ].append(row)
        for batch in batches:
            append_file(data_dir, name, batch)
    with stopping(*failure_point):
        stream(spark, str(data_dir), str(tmp_path / "stream"), files_per_batch=1)
    assert_matches_sql(
        stream(spark, str(data_dir), str(tmp_path / "stream"), files_per_batch=1),
        sql,
        str(data_dir),
    )


@pytest.mark.parametrize(
    "stop",
    [(tally.Tally, "add", 4), (SummaryTable, "replace", 1)],
    ids=["early", "late"],
)
def test_late_arriving_profile_reclassifies_earlier_activity_exactly_once(
    spark, tmp_path, stop
):
    def run_and_get_first_day_by_os():
        cube_df = cube.stream_daily_cube(
            spark, str(tmp_path / "data"), str(tmp_path / "stream")
        )
        first_day_df = cube_df.filter("event_date = '2022-06-01' AND dimension = 'os'")
        return rows_of(first_day_df.select("dimension_value", "messages_received"))

    append_logs(tmp_path / "data", messages=[message_row("2022-06-01", 1, 2)])
    assert run_and_get_first_day_by_os() == [("iOS", 0), ("unknown", 1)]
    append_logs(tmp_path / "data", feed=[feed_row("2022-06-09", 2, os="Android")])
    with stopping(*stop):
        run_and_get_first_day_by_os()
    assert run_and_get_first_day_by_os() == [("Android", 1), ("iOS", 0)]


def test_cohort_emptied_by_late_data_is_removed(spark, tmp_path):
    for day in (5, 4):
        append_logs(tmp_path / "data", feed=[feed_row(f"2022-06-0{day}", 1)])
        cohorts_df = retention.stream_new_user_retention(
            spark, str(tmp_path / "data"), str(tmp_path / "stream")
        )
        assert rows_of(
            cohorts_df.selectExpr("day(start_date)", "new_users", "returned")
        ) == [(day, 1, 5 - day)]


def test_late_registered_experiment_includes_already_processed_rows(spark, tmp_path):
    tables = edge_case_tables()
    data_dir = tmp_path / "data"
    stream_dir = str(tmp_path / "stream")
    append_file(data_dir, "feed_actions", tables["feed_actions"])
    pq.write_table(
        arrow_table("experiments", tables["experiments"][:2]),
        data_dir / "experiments.parquet",
    )
    experiments.stream_experiment_monitor(spark, str(data_dir), stream_dir)
    updated = [
        experiment_row(1, "2022-06-06", "2022-06-12", 0, 1),
        experiment_row(9, "2022-06-01", "2022-06-20", 2, 3),
    ]
    pq.write_table(
        arrow_table("experiments", updated), data_dir / "experiments.parquet"
    )
    results_df = experiments.stream_experiment_monitor(spark, str(data_dir), stream_dir)
    assert_matches_sql(results_df, experiments_sql.EXPERIMENT_RESULTS, str(data_dir))


def test_alerts_are_correct_after_restarts_with_lagging_sources(spark, tmp_path):
    tables = edge_case_tables()
    data_dir = tmp_path / "data"
    stream_dir = str(tmp_path / "stream")
    feed, messages = (tables[name] for name in LOG_TABLES)
    append_logs(data_dir, feed[:1500], messages[:1200])
    append_logs(data_dir, feed[1500:3700], messages[1200:1400])
    with stopping(SnapshotTable, "commit", on_call=2):
        alerts.stream_anomaly_alerts(
            spark, str(data_dir), stream_dir, files_per_batch=1
        )
    early_alerts = rows_of(
        alerts.stream_anomaly_alerts(spark, str(data_dir), stream_dir, input_ends=False)
    )
    # The input ends with a spike in a slot that no later row closes. The second failure interrupts its evaluation.
    last_slots = [datetime(2022, 7, 9) + index * SLOT for index in range(9)]
    feed += [feed_row(period, 1) for period in last_slots + last_slots[-1:] * 20]
    messages += [message_row(period, 1, 2) for period in last_slots]
    append_logs(data_dir, feed[3700:], messages[1400:])
    with stopping(alerts, "write_table", on_call=2):
        alerts.stream_anomaly_alerts(spark, str(data_dir), stream_dir, input_ends=True)
    final_df = alerts.stream_anomaly_alerts(
        spark, str(data_dir), stream_dir, input_ends=True
    )
    assert_matches_sql(final_df, alerts_sql.ALERTS_AT_CLOSE, str(data_dir))
    assert ("views", last_slots[-1], 21, 1, 1) in rows_of(final_df)
    assert set() < set(early_alerts) < set(rows_of(final_df))
    assert all(
        row.metric in row.message
        for row in spark.read.parquet(f"{stream_dir}/alerts").collect()
    )


@pytest.mark.parametrize("input_ends", [None, True])
def test_future_timestamp_and_partial_slot_do_not_affect_later_runs(
    spark, tmp_path, input_ends
):
    def append_and_run(feed, message_times):
        append_logs(
            tmp_path / "data", feed, [message_row(ts, 1, 2) for ts in message_times]
        )
        alerts_df = alerts.stream_anomaly_alerts(
            spark, f"{tmp_path}/data", f"{tmp_path}/stream", input_ends=input_ends
        )
        return rows_of(alerts_df.select("metric", "period", "value"))

    timestamps = [datetime(2022, 6, 1, 0, 5) + index * SLOT for index in range(24)]
    views = [feed_row(ts, 1) for ts in timestamps for _ in range(4)]
    future_event = feed_row("2023-01-01", 1, loaded_at=timestamps[0])
    # The first run receives only one of the four views in its last slot.
    assert bool(append_and_run([future_event, *views[:45]], timestamps[:12])) == bool(
        input_ends
    )
    spike = [feed_row(timestamps[22], 1)] * 20
    assert append_and_run([*views[45:], *spike], timestamps[12:]) == [
        ("views", datetime(2022, 6, 1, 5, 30), 24)
    ]


@pytest.mark.parametrize("stream", STREAMS, ids=name_of)
def test_micro_batch_shuffles_only_its_own_users(spark, tmp_path, stream):
    def append_and_run(users, ts):
        feed = [
            feed_row(ts, user, post_id=user, exp_group=user % 2, age=None)
            for user in users
        ]
        append_logs(
            tmp_path / "data", feed, [message_row(ts, user, user + 1) for user in users]
        )
        return stream(spark, f"{tmp_path}/data", f"{tmp_path}/stream")

    append_file(
        tmp_path / "data", "experiments", [experiment_row(1, "2022-06-01", None, 0, 1)]
    )
    append_and_run(range(5000), "2022-06-01 10:05")
    with measured_work(spark, tmp_path) as metrics:
        results_df = append_and_run(range(4998, 5002), "2022-06-01 10:20")
    assert 0 < metrics["shuffled"] < 500
    assert_matches_sql(results_df, STREAMS[stream], f"{tmp_path}/data")


def test_incremental_aggregate_bounds_file_count_and_recovers_from_failed_compaction(
    spark, tmp_path, monkeypatch
):
    def make_batch(batch_id):
        """Return the same ten keys for one date, plus a key on another date added in batch 0 and retracted in 3."""
        base_df = spark.range(10, numPartitions=1).selectExpr(
            "DATE '2022-06-02' AS event_date", "id", "1L AS n"
        )
        delta = {0: 1, 3: -1}.get(batch_id)
        return (
            base_df.union(spark.sql(f"SELECT DATE '2022-06-01', 0L, {delta}L"))
            if delta
            else base_df
        )

    def open_aggregate():
        return tally.Tally(
            make_batch(0),
            lambda df: merge_counts(df, "event_date", "id").filter("n != 0"),
            str(tmp_path),
        )

    monkeypatch.setattr(tally, "RECENT_BATCHES", 3)
    aggregate, file_counts = open_aggregate(), []
    for batch_id in range(21):
        if batch_id == 9:
            with stopping(SnapshotTable, "commit", on_call=1):
                aggregate.add(make_batch(batch_id), batch_id)
            open_aggregate().add(make_batch(batch_id), batch_id)
            aggregate = open_aggregate()
        aggregate.add(make_batch(batch_id), batch_id)
        file_counts.append(len(list(tmp_path.rglob("*.parquet"))))
    assert rows_of(aggregate.merged()) == [
        (date(2022, 6, 2), key, 21) for key in range(10)
    ]
    assert aggregate.parts().count() == 10 * (1 + 3)
    assert max(file_counts[8:]) <= max(file_counts[:8])


def test_exported_events_are_deduplicated_regardless_of_lateness(spark, tmp_path):
    events = [
        feed_row(f"2022-06-0{day}", 1, os=os) for day in (1, 9) for os in ("", None)
    ]
    lines = [export_line(event, schemas.FEED_EVENT) for event in events]
    landing_dir = tmp_path / "inbox"
    logs_dir = str(tmp_path / "logs")
    landing_dir.mkdir()
    (landing_dir / "1.tsv").write_text(
        "\n".join(["time\tuser_id", lines[0], lines[0], lines[2]])
    )
    # Fail after the events are written to the log but before Spark commits the micro-batch.
    with stopping(DatedTable, "_update_catalog", on_call=1):
        exports.stream_exports(spark, str(landing_dir), folder=logs_dir)
    # The last line is deliberately malformed.
    (landing_dir / "2.tsv").write_text("\n".join([*lines, "cut short"]))
    log_df = exports.stream_exports(
        spark, str(landing_dir), folder=logs_dir, files_per_batch=1
    )
    assert rows_of(log_df.select("ts", "os")) == [
        (datetime(2022, 6, day), os) for day in (1, 9) for os in ("", None)
    ]
    assert rows_of(
        spark.read.parquet(f"{logs_dir}/quarantine/feed").select("status")
    ) == [("bad_shape",), ("header",)]
