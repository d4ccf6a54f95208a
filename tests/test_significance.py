"""Check the statistical tests against worked examples and brute-force reference implementations."""

import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from feedpulse.functions.tails import (
    chi_square_tail,
    student_t_p_value,
    normal_two_sided_p_value,
)
from feedpulse.operators import ratios, significance
from feedpulse.plans import comparisons, experiments
from feedpulse.plans.comparisons_sql import EXPERIMENT_WEEK_FILTER
from feedpulse.plans.experiments_sql import EXPERIMENT_UNITS
from feedpulse.plans.stages import experiment as stages
from tests import brute_force
from tests.builders import experiment_row, unit_rows, write_tables
from tests.compare import rows_of, run_sql

CONTROL = [(1, 10), (2, 10), (6, 20), (2, 5)]
TREATMENT = [(3, 10), (10, 20), (3, 5), (8, 10)]


def make_arm_values(spark, **arms_by_name):
    rows = [
        (name, arm, None if value is None else float(value))
        for name, arms in arms_by_name.items()
        for arm, values in zip(("control", "treatment"), arms)
        for value in values
    ]
    return spark.createDataFrame(rows, "name string, arm string, value double")


def expected_tests(control, treatment, rank_digits=None):
    to_rank = [
        [round(value, rank_digits) for value in arm] if rank_digits else arm
        for arm in (control, treatment)
    ]
    stats = (
        brute_force.effect(control, treatment),
        brute_force.welch_p(control, treatment),
    )
    return pytest.approx(
        (len(control), len(treatment), *stats, brute_force.mann_whitney_p(*to_rank)),
        abs=1e-9,
    )


def registered_arms(data_dir):
    arms = defaultdict(list)
    for row in run_sql(EXPERIMENT_UNITS, data_dir).to_pylist():
        arms[row["experiment_id"], row["arm"]].append(
            brute_force.Unit(row["user_id"], row["likes"], row["views"])
        )
    return arms


def test_tail_probabilities_match_closed_forms(spark):
    one = F.lit(1.0)
    two = F.lit(2.0)
    null = F.lit(None).cast("double")
    tails_df = spark.range(1).select(
        student_t_p_value(two, one),
        student_t_p_value(-two, two),
        student_t_p_value(two, F.lit(1e9)),
        normal_two_sided_p_value(F.lit(30.0)),
        normal_two_sided_p_value(-one),
        chi_square_tail(F.lit(3.0), two),
        student_t_p_value(null, one),
        normal_two_sided_p_value(null),
        chi_square_tail(one, F.lit(0)),
    )
    expected_student_t = (
        1 - 2 * math.atan(2) / math.pi,
        1 - 2 / math.sqrt(6),
        math.erfc(math.sqrt(2)),
    )
    expected_others = (math.erfc(30 / math.sqrt(2)), 1, math.exp(-1.5))
    assert tails_df.first()[:6] == pytest.approx(
        (*expected_student_t, *expected_others), rel=1e-6, abs=0
    )
    assert tails_df.first()[6:] == (None, None, None)


def test_small_experiment_matches_hand_computed_values(spark):
    rows = [
        ("e", arm, *unit)
        for arm, units in (("control", CONTROL), ("treatment", TREATMENT))
        for unit in units
    ]
    units_df = spark.createDataFrame(
        rows, "name string, arm string, likes long, views long"
    )
    ctr_df = units_df.withColumn("value", F.col("likes") / F.col("views"))
    welch = significance.run_welch_test(ctr_df, ["name"]).first()
    assert (welch.t, welch.dof, welch.p) == pytest.approx(
        (2.449490, 5.010309, 0.057871), abs=1e-6
    )
    mann_whitney = significance.mann_whitney(ctr_df, ["name"]).first()
    assert (mann_whitney.u, mann_whitney.z, mann_whitney.p) == pytest.approx(
        (14.5, 1.742454, 0.081429), abs=1e-6
    )
    pooled_df = ratios.with_pooled_ctrs(units_df, ["name"])
    first_unit = (
        pooled_df.filter("likes = 1")
        .select(
            ratios.smoothed_ctr_expr(),
            ratios.smoothed_ctr_expr(0),
            ratios.linearized_likes_expr(),
        )
        .first()
    )
    assert tuple(first_unit) == pytest.approx((4 / 27, 0.1, -13 / 9))
    sums_by_arm = dict(
        pooled_df.groupBy("arm").agg(F.sum(ratios.linearized_likes_expr())).collect()
    )
    assert sums_by_arm == pytest.approx({"control": 0, "treatment": 13})


def test_degenerate_arms_return_null_p_values(spark, as_if_huge):
    values_df = make_arm_values(
        spark,
        constant=([0.1] * 77, [0.7] * 53),
        lone=([1], [2, 3]),
        one_sided=([], [1, 2]),
        tied=([0.3] * 9, [0.3, None]),
    ).repartition(7)
    results = {
        row.name: row
        for row in significance.run_welch_and_mann_whitney(
            values_df, ["name"]
        ).collect()
    }
    assert all(row.welch_p is None for row in results.values())
    assert {name for name, row in results.items() if row.mann_whitney_p is None} == {
        "one_sided",
        "tied",
    }


def test_mann_whitney_is_correct_across_range_partitions_and_symmetric_in_arms(
    spark, as_if_huge
):
    rng = random.Random(3)
    control, treatment = (
        [rng.choice([0, rng.randrange(40), rng.gauss(9, 9)]) for _ in range(n)]
        for n in (300, 200)
    )
    results_df = significance.mann_whitney(
        make_arm_values(spark, a=(control, treatment), b=(treatment, control)), ["name"]
    )
    (u, p), (swapped_u, swapped_p) = (
        results_df.orderBy("name").select("u", "p").collect()
    )
    assert u == brute_force.mann_whitney_u(control, treatment) == 300 * 200 - swapped_u
    assert (p, swapped_p) == pytest.approx(
        (brute_force.mann_whitney_p(control, treatment),) * 2
    )


def test_daily_monitor_t_statistic_is_null_while_all_ctrs_are_equal(spark, tmp_path):
    feed = [
        row
        for user in range(1, 9)
        for row in unit_rows("2022-06-13", user, user % 2, 3 * user, 7 * user)
    ]
    feed += unit_rows("2022-06-14", 1, 1, 1, 0)
    data_dir = write_tables(
        tmp_path,
        feed_actions=feed,
        experiments=[experiment_row(1, "2022-06-13", None, 0, 1)],
    )
    daily_df = experiments.experiment_daily_monitor(spark, data_dir).orderBy(
        "event_date"
    )
    assert [row.t for row in daily_df.collect()] == [None, pytest.approx(1)]


def test_user_buckets_match_standard_unsigned_hash(spark, awkward_dir):
    for num_buckets in (50, 7, 1):
        bucket_by_user = dict(
            stages.user_buckets(spark, awkward_dir, num_buckets).collect()
        )
        assert bucket_by_user == {
            user: brute_force.bucket_of(user, num_buckets) for user in bucket_by_user
        }
    assert {-(2**63), 2**63 - 1} <= set(bucket_by_user)


def test_bucket_ctr_matches_brute_force(spark, awkward_dir):
    expected = [
        (
            *arm,
            bucket,
            len(units),
            sum(u.likes for u in units),
            sum(u.views for u in units),
            brute_force.pooled(units),
        )
        for arm, arm_units in registered_arms(awkward_dir).items()
        for bucket, units in brute_force.group_by_bucket(arm_units).items()
    ]
    assert rows_of(experiments.bucket_ctr(spark, awkward_dir)) == sorted(expected)


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_transformed_tests_match_brute_force(spark, request, data):
    data_dir = request.getfixturevalue(data)
    arms = registered_arms(data_dir)
    results = rows_of(experiments.transformed_ctr_tests(spark, data_dir))
    assert len(results) == 3 * run_sql("FROM experiments", data_dir).num_rows
    for experiment_id, transform, *stats in results:
        control, treatment = (
            arms[experiment_id, "control"],
            arms[experiment_id, "treatment"],
        )
        values = [
            brute_force.apply_transform(transform, arm, control)
            for arm in (control, treatment)
        ]
        assert tuple(stats) == expected_tests(*values, rank_digits=9)


def test_bucket_tests_match_brute_force(spark, sample_dir):
    groups = brute_force.units_by_group(sample_dir, EXPERIMENT_WEEK_FILTER)
    assert rows_of(
        stages.group_buckets(spark, sample_dir).select(
            "exp_group", "bucket", "bucket_ctr"
        )
    ) == sorted(
        (group, bucket, brute_force.pooled(units))
        for group, group_units in groups.items()
        for bucket, units in brute_force.group_by_bucket(group_units).items()
    )
    results = rows_of(stages.bucket_tests(spark, sample_dir))
    assert [row[:2] for row in results] == [(0, 3), (1, 2)]
    for row in results:
        assert row[2:] == expected_tests(
            *(
                brute_force.apply_transform("bucket", groups[group], [])
                for group in row[:2]
            )
        )


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir", "empty_dir"])
def test_scorecard_matches_brute_force(spark, request, tmp_path, data):
    data_dir = request.getfixturevalue(data)
    groups = brute_force.units_by_group(data_dir, EXPERIMENT_WEEK_FILTER)
    arms = groups[1], groups[2]
    results = {
        row[:2]: row
        for row in comparisons.experiment_scorecard(
            spark, data_dir, output=str(tmp_path)
        ).collect()
    }
    assert len(results) == 7
    histograms = spark.read.parquet(f"{tmp_path}/histograms").collect()
    for transform, num_bins in (("raw", 50), ("smoothed", 50), ("bucket", 20)):
        values = [brute_force.apply_transform(transform, arm, []) for arm in arms]
        assert (
            *results[transform, "welch"][2:6],
            results[transform, "mann_whitney"].p,
        ) == expected_tests(*values)
        histogram = [row for row in histograms if row.transform == transform]
        assert sum(row.n for row in histogram) == sum(map(len, values))
        assert max((row.bin for row in histogram), default=num_bins - 1) == num_bins - 1
    interval = results["bootstrap", "interval"]
    assert (interval.n_control, interval.n_treatment, interval.p) == (
        *map(len, arms),
        None,
    )
    if all(arms):
        assert interval.effect == pytest.approx(
            brute_force.pooled(arms[1]) - brute_force.pooled(arms[0])
        )
        assert interval.ci_low < interval.effect < interval.ci_high
        assert spark.read.parquet(f"{tmp_path}/bootstrap").count() == 1000
        assert spark.read.text(f"{tmp_path}/units_preview").count() == 1 + 5
