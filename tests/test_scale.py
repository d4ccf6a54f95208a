"""Tests for the optimizations that let jobs scale to large, skewed inputs."""

import random
import re
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from feedpulse.operators.audience import MAX_COMMON_VALUES
from feedpulse.operators.joins import (
    BROADCAST_THRESHOLD_KEY,
    join_lookup,
    apply_bloom_filter,
)
from feedpulse.operators.merging import match_events
from feedpulse.operators.ordering import (
    compute_exact_quantiles,
    get_top_n_per_group,
    with_running_total,
)
from feedpulse.operators.sessions import sessionize
from feedpulse.plans import (
    audience,
    audience_sql,
    cube,
    experiments,
    monitoring,
    reports,
    users,
    users_sql,
)
from feedpulse.plans.inspection import log_quality_audit
from feedpulse.plans.stages import experiment, load, report
from feedpulse.sources.logs import LOGS, log_table, read_feed, read_log
from tests.builders import experiment_row, feed_row, message_row, write_tables
from tests.compare import assert_matches_sql, rows_of
from tests.work import measured_work


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture(scope="module")
def partitioned_dir(spark, awkward_dir, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("partitioned"))
    for log in LOGS:
        log_table(spark, data_dir, log).write_batch(
            read_log(spark, awkward_dir, log), "all"
        )
    return data_dir


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, as_if_huge, how):
    df = spark.range(900).selectExpr(
        "id", "CASE id % 4 WHEN 0 THEN 2 WHEN 1 THEN 3 WHEN 2 THEN id % 50 END AS key"
    )
    lookup_df = spark.range(60).selectExpr("id % 20 * 2 AS key", "id AS label")
    assert rows_of(join_lookup(df, lookup_df, ["key"], how)) == rows_of(
        df.join(lookup_df, "key", how)
    )


def test_hot_key_is_distributed_across_partitions(spark, as_if_huge):
    df = join_lookup(
        spark.range(8000).selectExpr("id", "id DIV 7000 AS key"),
        spark.range(2).toDF("key"),
        ["key"],
    )
    assert (
        max(
            row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 2000
    )


def test_broadcast_decision_uses_measured_size_in_bytes(spark, configure, plan_of):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure(BROADCAST_THRESHOLD_KEY, 10_000)
    df = spark.range(100)
    small_df, large_df = (
        spark.range(10).selectExpr("id", f"repeat('x', {length}) AS text")
        for length in (10, 2000)
    )
    assert "SortMergeJoin" not in plan_of(join_lookup(df, small_df, ["id"]))
    assert "SortMergeJoin" in plan_of(join_lookup(df, large_df, ["id"]))


@pytest.mark.parametrize("limit, most_others", [(-1, 9000), (24_000, 50)])
def test_bloom_filter_has_no_false_negatives_at_any_size(
    spark, configure, limit, most_others
):
    configure(BROADCAST_THRESHOLD_KEY, limit)
    filtered_df = apply_bloom_filter(
        spark.range(10_000),
        F.xxhash64("id"),
        spark.range(1000).select(F.xxhash64("id")),
    )
    ids = sorted(row_id for (row_id,) in filtered_df.collect())
    assert ids[:1000] == list(range(1000)) and len(ids) - 1000 <= most_others


def test_running_totals_accumulate_across_range_partitions(spark, as_if_huge):
    df = spark.range(500).selectExpr("int(id >= 450) AS part", "id", "id % 7 AS weight")
    weights = np.arange(500) % 7
    expected = [
        (part, n, weights[n], weights[start:n].sum(), weights[start:end].sum())
        for part, (start, end) in enumerate([(0, 450), (450, 500)])
        for n in range(start, end)
    ]
    assert (
        rows_of(with_running_total(df, ["part"], ["id"], F.col("weight"))) == expected
    )


def test_exact_quantiles_match_numpy(spark, as_if_huge):
    rng = random.Random(1)
    groups = {
        size: [rng.choice([0.0, rng.random()]) for _ in range(size)]
        for size in (1, 2, 5, 334)
    }
    rows = [(size, value) for size in groups for value in [*groups[size], None]]
    values_df = spark.createDataFrame(rows, "size int, value double")
    levels = {"least": 0.0, "q25": 0.25, "q90": 0.9, "greatest": 1.0}
    for size, n, *quantiles in compute_exact_quantiles(
        values_df, ["size"], levels
    ).collect():
        assert (n, *quantiles) == pytest.approx(
            (size, *np.quantile(groups[size], list(levels.values())))
        )


def test_top_n_applies_partial_limit_before_final_shuffle(spark, plan_of):
    df = spark.range(9000).selectExpr("id % 2 AS part", "id")
    assert re.search(
        r"row_number\(\), 50, Partial",
        plan_of(get_top_n_per_group(df, ["part"], ["id"], 50)),
    )
    large_n_df = get_top_n_per_group(df, ["part"], ["id"], 1500)
    assert "_share" in plan_of(large_n_df)
    assert rows_of(large_n_df) == [
        (part, 2 * index + part, index + 1) for part in (0, 1) for index in range(1500)
    ]


@pytest.mark.parametrize("busy_rows", [0, 100])
def test_sessions_for_hot_users_match_reference_sql(
    spark, awkward_dir, as_if_huge, busy_rows
):
    sessions_df = sessionize(read_feed(spark, awkward_dir), busy_rows=busy_rows)
    assert_matches_sql(sessions_df, users_sql.FEED_SESSIONS, awkward_dir)


@pytest.mark.parametrize("busy_rows", [0, 100])
def test_gap_equal_to_timeout_does_not_split_session(spark, tmp_path, busy_rows):
    times = [
        "2022-06-01 23:50",
        "2022-06-02 00:00",
        "2022-06-02 00:00",
        "2022-06-02 00:10:00.000001",
    ]
    feed_df = read_feed(
        spark,
        write_tables(tmp_path, feed_actions=[feed_row(time, 1) for time in times]),
    )
    sessions_df = sessionize(feed_df, timedelta(minutes=10), busy_rows)
    assert rows_of(sessions_df.select("row_count", "posts")) == [(1, 1), (3, 1)]


@pytest.mark.parametrize("busy_rows", [0, 100])
def test_session_is_merged_across_overlapping_input_partitions(
    spark, tmp_path, busy_rows
):
    partitions = [
        {"10:00": 1, "10:29": 2},
        {"10:00": 2, "10:05": None},
        {"10:10": 3, "10:59": 1, "11:30": None},
    ]
    feed_dfs = []
    for index, partition in enumerate(partitions):
        (partition_dir := tmp_path / str(index)).mkdir()
        rows = [
            feed_row(f"2022-06-01 {time}", 1, post_id=post)
            for time, post in partition.items()
        ]
        feed_dfs.append(
            read_feed(spark, write_tables(partition_dir, feed_actions=rows))
        )
    sessions_df = sessionize(
        feed_dfs[0].union(feed_dfs[1]).union(feed_dfs[2]), busy_rows=busy_rows
    )
    assert rows_of(sessions_df.select("row_count", "views", "posts")) == [
        (1, 1, 0),
        (6, 6, 3),
    ]


def test_dashboard_is_exact_when_cardinality_exceeds_bitmask_capacity(spark, tmp_path):
    countries = [
        None,
        "unknown",
        "",
        "all",
        *(f"land {index}" for index in range(2 * MAX_COMMON_VALUES)),
    ]
    feed = [
        feed_row(
            f"{day} 10:00",
            index % 17,
            post_id=index % 5 or None,
            country=country,
            age=index or None,
        )
        for day in ("2022-05-31", "2022-06-01", "2022-06-06")
        for index, country in enumerate(countries)
    ]
    data_dir = write_tables(tmp_path, feed_actions=feed)
    assert_matches_sql(
        audience.feed_dashboard_metrics(spark, data_dir),
        audience_sql.FEED_DASHBOARD,
        data_dir,
    )


@pytest.mark.parametrize(
    "job",
    [
        report.top_posts,
        load.yesterdays_message_counts,
        monitoring.alert_chart_bands,
        experiment.user_ctrs,
    ],
)
def test_date_filtered_jobs_prune_partitions(
    spark, partitioned_dir, awkward_dir, plan_of, job
):
    result_df = job(spark, partitioned_dir)
    plan = plan_of(result_df)
    assert (
        plan.count("ReadSchema")
        == len(re.findall(r"PartitionFilters: \[.*event_date#\d+ <= 2022", plan))
        > 0
    )
    assert rows_of(result_df) == rows_of(job(spark, awkward_dir))


@pytest.mark.parametrize(
    "job", [reports.app_daily_kpis, monitoring.sigma_band, experiments.welch_t_test]
)
def test_plans_prune_columns_and_avoid_python_udfs_and_cross_joins(
    spark, sample_dir, plan_of, job
):
    plan = plan_of(job(spark, sample_dir))
    assert not re.search(r"ReadSchema: .*(country|post_id|loaded_at)", plan)
    assert not re.search("Python|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize(
    "job, scans", [(audience.feed_dashboard_metrics, 2), (users.feed_sessions, 1)]
)
def test_feed_is_scanned_at_most_twice_and_aggregated_before_shuffle(
    spark, tmp_path, job, scans
):
    feed = [
        feed_row(f"2022-06-01 10:{index % 20:02}", index % 3, post_id=index % 2)
        for index in range(10_000)
    ]
    with measured_work(spark, tmp_path) as metrics:
        job(spark, write_tables(tmp_path, feed_actions=feed)).collect()
    assert metrics["read"] // len(feed) == scans
    assert 0 < metrics["shuffled"] < 500


def offer_one_event(spark, data_dir):
    stored_df = read_feed(spark, data_dir)
    return match_events(stored_df, stored_df.filter("user_id = 7"))


@pytest.mark.parametrize(
    "job", [cube.daily_cube_load, experiments.arm_spillover, offer_one_event]
)
def test_irrelevant_history_is_filtered_before_shuffle(spark, tmp_path, job):
    feed = [feed_row("2022-01-01", user) for user in range(5000)] + [
        feed_row("2022-06-26", 1, os=None)
    ]
    messages = [message_row("2022-01-01", user, user + 1) for user in range(5000)]
    registry = [experiment_row(1, "2022-06-20", None, 0, 1)]
    with measured_work(spark, tmp_path) as metrics:
        job(
            spark,
            write_tables(
                tmp_path,
                feed_actions=feed,
                message_actions=messages,
                experiments=registry,
            ),
        ).collect()
    assert 0 < metrics["shuffled"] < 500


def test_audit_shuffles_hashes_and_handles_collisions(spark, tmp_path):
    rng = random.Random(2)
    feed = [feed_row("2022-06-01", 1, rng.randbytes(40).hex()) for _ in range(5000)]
    # Spark's hash skips nulls, so these two distinct events produce a hash collision.
    colliding = [
        feed_row("2022-06-01", 2, gender=None, age=1),
        feed_row("2022-06-01", 2, gender=1, age=None),
    ]
    data_dir = write_tables(
        tmp_path,
        feed_actions=[*feed, *feed[:3], feed[0], *colliding, feed_row("2022-06-02", 1)],
    )
    with measured_work(spark, tmp_path) as metrics:
        assert rows_of(
            log_quality_audit(spark, data_dir).select("row_count", "repeated_rows")
        ) == [(1, 0), (5006, 4)]
    assert metrics["shuffled_bytes"] < 20 * len(feed)
