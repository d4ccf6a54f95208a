"""Validate resampling methods against NumPy reference simulations and check reproducibility."""

import math
import random

import numpy as np
import pandas as pd
import pytest

from feedpulse.operators import resampling, units
from feedpulse.plans import comparisons, defaults, experiments
from feedpulse.plans.comparisons_sql import (
    EXPERIMENT_WEEK_FILTER,
    UNTREATED_WEEK_FILTER,
)
from feedpulse.plans.experiments_sql import EXPERIMENT_UNITS
from feedpulse.plans.stages import experiment as stages
from feedpulse.sources.logs import read_feed
from tests import brute_force
from tests.builders import unit_rows, write_tables
from tests.compare import assert_same_table, rows_of, run_sql


def reference_bootstrap_ctrs(likes, views, rng, replicates=20_000):
    weights = rng.poisson(1, (replicates, len(likes)))
    weighted_views = weights @ np.asarray(views, dtype=float)
    return (
        weights
        @ np.asarray(likes)
        / np.where(weighted_views > 0, weighted_views, np.nan)
    )


@pytest.fixture(scope="module")
def ideal_split_check(sample_dir):
    """Return reference means and p-values for 10,000 simulated sample pairs, plus group and sample sizes."""
    groups = brute_force.units_by_group(sample_dir, UNTREATED_WEEK_FILTER)
    ctrs = [
        np.array(brute_force.apply_transform("raw", groups[group], []))
        for group in (2, 3)
    ]
    k = min(map(len, ctrs)) // 2
    rng = np.random.default_rng(0)
    a, b = (
        rng.permuted(np.tile(values, (10_000, 1)), axis=1)[:, :k] for values in ctrs
    )
    moments = zip(
        b.mean(axis=1) - a.mean(axis=1), a.var(axis=1, ddof=1), b.var(axis=1, ddof=1)
    )
    p = np.array(
        [
            brute_force.welch_p_from_moments(effect, variances, (k, k))
            for effect, *variances in moments
        ]
    )
    return {"mean_a": a.mean(axis=1), "mean_b": b.mean(axis=1), "p": p}, (
        *map(len, ctrs),
        k,
    )


def test_bootstrap_distribution_matches_per_user_poisson_weighting(spark, sample_dir):
    groups = brute_force.units_by_group(sample_dir, EXPERIMENT_WEEK_FILTER)
    rng = np.random.default_rng(0)
    control, treatment = (
        reference_bootstrap_ctrs(*np.array(groups[group]).T[1:], rng)
        for group in (1, 2)
    )
    actual = comparisons.poisson_bootstrap(spark, sample_dir).toPandas()
    assert sorted(actual["replicate"]) == list(range(1000))
    for name, reference in (
        ("ctr_control", control),
        ("ctr_treatment", treatment),
        ("diff", treatment - control),
    ):
        assert brute_force.ks_statistic(actual[name], reference) < 0.06
    summary = stages.bootstrap_difference(spark, sample_dir).first()
    assert tuple(summary) == pytest.approx(
        (
            actual["diff"].mean(),
            *np.quantile(actual["diff"], [0.025, 0.975]),
            (actual["diff"] > 0).mean(),
        )
    )


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_confidence_intervals_match_reference_percentiles(spark, request, data):
    data_dir = request.getfixturevalue(data)
    rng = np.random.default_rng(0)
    all_units = run_sql(EXPERIMENT_UNITS, data_dir).to_pandas()
    intervals = experiments.bootstrap_intervals(spark, data_dir).collect()
    assert len(intervals) == run_sql("FROM experiments", data_dir).num_rows
    for row in intervals:
        experiment_units = all_units[all_units["experiment_id"] == row.experiment_id]
        control, treatment = (
            experiment_units[experiment_units["arm"] == arm] for arm in units.ARMS
        )
        if not (control["views"].any() and treatment["views"].any()):
            assert row[1:] == (None,) * 4
            continue
        reference = np.subtract(
            *(
                reference_bootstrap_ctrs(arm["likes"], arm["views"], rng)
                for arm in (treatment, control)
            )
        )
        reference = reference[~np.isnan(reference)]
        assert (
            np.quantile(reference, 0.01) <= row.ci_low <= np.quantile(reference, 0.05)
        )
        assert (
            np.quantile(reference, 0.95) <= row.ci_high <= np.quantile(reference, 0.99)
        )
        assert row.share_positive == pytest.approx((reference > 0).mean(), abs=0.05)


def test_aa_resampling_matches_reference_distribution(
    spark, sample_dir, ideal_split_check
):
    reference, (_, _, k) = ideal_split_check
    actual = comparisons.aa_resample_pvalues(spark, sample_dir).toPandas()
    assert sorted(actual["replicate"]) == list(range(10_000))
    assert set(actual["k"]) == {k}
    for name, values in reference.items():
        assert brute_force.ks_statistic(actual[name], values) < 0.03
    for row in actual.head(20).itertuples():
        expected = brute_force.welch_p_from_moments(
            row.mean_b - row.mean_a, (row.var_a, row.var_b), (k, k)
        )
        assert row.p == pytest.approx(expected, abs=1e-9)
    rates = rows_of(
        stages.false_positive_rates(spark, sample_dir).select("significant", "level")
    )
    assert rates == [
        ((actual["p"] <= level).sum(), level) for level in (0.01, 0.05, 0.1)
    ]


def test_split_check_counts_significant_tests_and_writes_histograms(
    spark, sample_dir, ideal_split_check, tmp_path
):
    reference, sizes = ideal_split_check
    summary = comparisons.aa_split_check(
        spark, sample_dir, output=str(tmp_path)
    ).first()
    assert summary[:4] == (*sizes, 10_000)
    expected = (reference["p"] <= 0.05).sum()
    assert abs(summary.significant - expected) < 5 * math.sqrt(expected) + 3
    assert summary.pct_significant == summary.significant / 100
    for name, total in (
        ("ctr_histogram", sizes[0] + sizes[1]),
        ("p_histogram", 10_000),
    ):
        assert (
            spark.read.parquet(f"{tmp_path}/{name}").selectExpr("sum(n)").first()[0]
            == total
        )


def test_subsamples_are_drawn_without_replacement(spark, as_if_huge):
    rows = [(arm, user, float(2**user)) for arm in units.ARMS for user in range(9)]
    values_df = spark.createDataFrame(rows, "arm string, user_id long, value double")
    results = resampling.run_subsample_tests(
        values_df, size=500, replicates=3000, seed=1
    ).collect()
    # Values are powers of two, so each sample's sum is a bitmask of the sampled units.
    bitmasks = [
        round(row.k * mean)
        for row in results
        for mean in (row.mean_control, row.mean_treatment)
    ]
    assert {bitmask.bit_count() for bitmask in bitmasks} == {4}
    assert len(set(bitmasks)) == math.comb(9, 4)


def test_subsamples_from_large_arms_weight_values_by_frequency(spark):
    # A third of the units share the value 0, and the rest are spread over many values just above 1.
    values_df = spark.range(600_000).selectExpr(
        "if(id < 200000, 'control', 'treatment') AS arm",
        "if(id % 3 = 0, 0D, 1 + id % 5000 / 1e12) AS value",
    )
    results = resampling.run_subsample_tests(
        values_df, size=300, replicates=2000, seed=1
    ).toPandas()
    for arm in units.ARMS:
        assert set(results[f"n_{arm}"]) == {300}
        assert results[f"mean_{arm}"].mean() == pytest.approx(2 / 3, abs=0.003)
        assert results[f"mean_{arm}"].std() == pytest.approx(
            math.sqrt(2 / 9 / 300), rel=0.06
        )


@pytest.mark.parametrize("users, k", [(0, 0), (3, 1)])
def test_undersized_groups_return_all_replicates(spark, tmp_path, users, k):
    feed = [
        row
        for user in range(users)
        for group in (2, 3)
        for row in unit_rows("2022-06-06", user, group, user, 3)
    ]
    data_dir = write_tables(tmp_path, feed_actions=feed)
    assert rows_of(comparisons.aa_split_check(spark, data_dir, replicates=50)) == [
        (users, users, k, 50, 0, 0.0)
    ]
    replicates_df = comparisons.poisson_bootstrap(spark, data_dir, replicates=2)
    assert rows_of(replicates_df) == [(0, None, None, None), (1, None, None, None)]


def test_samples_have_exact_size_and_are_unbiased(spark, large_sample_dir):
    groups = brute_force.units_by_group(large_sample_dir, UNTREATED_WEEK_FILTER)
    samples = (
        comparisons.sample_per_arm(spark, large_sample_dir)
        .toPandas()
        .groupby("exp_group")
    )
    assert set(samples.groups) == set(groups)
    for group, sample in samples:
        population = pd.DataFrame(groups[group])
        n = len(population)
        k = min(500, len(population) // 2)
        assert (
            len(sample.merge(population))
            == sample["user_id"].nunique()
            == len(sample)
            == k
        )
        assert set(sample["group_size"]) == {n}
        standard_error = math.sqrt((n + 1) * (n - k) / (12 * k))
        for column in ("user_id", "views"):
            mean_rank = (
                population[column]
                .rank()[population["user_id"].isin(sample["user_id"])]
                .mean()
            )
            assert abs(mean_rank - (n + 1) / 2) < 4 * standard_error


@pytest.mark.parametrize(
    "draw",
    [
        lambda df, seed: resampling.sample_groups(df, ["arm"], 10, seed),
        lambda df, seed: resampling.bootstrap_ctrs(df, units.PAIR_KEYS, 30, seed),
        lambda df, seed: resampling.run_subsample_tests(
            df.withColumnRenamed("ctr", "value"), 10, 30, seed
        ),
    ],
    ids=["sample", "bootstrap", "subsamples"],
)
def test_sampling_depends_on_seed_but_not_partitioning(
    spark, sample_dir, request, draw
):
    df = units.build_pair_units(
        read_feed(spark, sample_dir),
        defaults.EXPERIMENT_WEEK,
        [defaults.EXPERIMENT_PAIR],
    )
    baseline = draw(df, 1).toArrow()
    with pytest.raises(AssertionError):
        assert_same_table(draw(df, -2).toArrow(), baseline)
    request.getfixturevalue("as_if_huge")
    assert_same_table(
        draw(df.repartition(5).sortWithinPartitions("views"), 1).toArrow(), baseline
    )


def test_power_matches_reference_simulation(spark, tmp_path):
    rng = random.Random(3)
    feed = []
    for user in range(200):
        views = rng.choice([1, 3, 30])
        likes = sum(rng.random() < 0.2 + 0.15 * (user % 2) for _ in range(views))
        feed += unit_rows("2022-06-13", user, user % 2, likes, views)
    data_dir = write_tables(tmp_path, feed_actions=feed)
    curves_df = comparisons.experiment_power_curves(
        spark, data_dir, pairs=[(0, 1), (0, 0), (0, 9)], sizes=[20, 600]
    )
    power = {
        (row.treatment_group, row.k, row.method): row.power
        for row in curves_df.collect()
    }

    groups = brute_force.units_by_group(data_dir, "true")
    samples = [
        [rng.choices(groups[group], k=20) for group in (0, 1)] for _ in range(500)
    ]
    for method in ("welch", "mann_whitney", "smoothed", "linearized"):
        transform = "raw" if method in ("welch", "mann_whitney") else method
        test = (
            brute_force.mann_whitney_p
            if method == "mann_whitney"
            else brute_force.welch_p
        )
        rejections = [
            test(
                *(brute_force.apply_transform(transform, arm, arms[0]) for arm in arms)
            )
            <= 0.05
            for arms in samples
        ]
        assert power[1, 20, method] == pytest.approx(
            sum(rejections) / len(rejections), abs=0.08
        )
        assert (power[1, 600, method], power[9, 600, method]) == (1, 0)
    assert power[0, 600, "welch"] == pytest.approx(0.05, abs=0.025)


def test_resampling_histograms_match_numpy(spark, sample_dir):
    bins = (
        comparisons.resampling_histograms(spark, sample_dir, split_replicates=500)
        .orderBy("bin")
        .toPandas()
    )
    ctrs = comparisons.poisson_bootstrap(spark, sample_dir).toPandas()
    p_values = comparisons.aa_resample_pvalues(
        spark, sample_dir, replicates=500
    ).toPandas()["p"]
    bootstrapped = {
        "control": ctrs["ctr_control"],
        "treatment": ctrs["ctr_treatment"],
        "diff": ctrs["diff"],
    }
    for name, values in {**bootstrapped, "aa_p": p_values}.items():
        counts, edges = max(
            (np.histogram(values, rule) for rule in ("sturges", "fd")),
            key=lambda hist: len(hist[0]),
        )
        series_bins = bins[bins["series"] == name]
        assert series_bins["n"].tolist() == counts.tolist()
        assert series_bins["lo"].tolist() == pytest.approx(edges[:-1])
