"""Detailed analyses of selected experiment groups and dates: the A/A check, the A/B scorecard and linearization.

Chart data is written to ``output``, which defaults to a new directory under the shared scratch directory.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.concurrency import run_concurrently
from feedpulse.functions.measures import pooled_ctr, subtract_with_tolerance
from feedpulse.functions.periods import DateRange
from feedpulse.operators import power, ratios, resampling, significance, units
from feedpulse.operators.activity import feed_activity
from feedpulse.operators.histograms import compute_histogram
from feedpulse.operators.joins import fill_missing_keys, cross_join_values
from feedpulse.operators.series import unpivot_metrics
from feedpulse.operators.significance import ARM_SIZE_COLUMNS
from feedpulse.operators.units import PAIR_KEYS, Pair
from feedpulse.plans.defaults import (
    EXPERIMENT_PAIR,
    EXPERIMENT_PAIRS,
    EXPERIMENT_WEEK,
    SEED,
    SIGNIFICANCE_LEVEL,
    UNTREATED_PAIR,
    UNTREATED_WEEK,
)
from feedpulse.scratch import materialize, new_scratch_path
from feedpulse.sources.logs import read_feed
from feedpulse.sources.outputs import write_csv, write_table

SAMPLE_SIZE = 500
SPLIT_REPLICATES = 10_000
BOOTSTRAP_REPLICATES = 1000
POWER_SIZES = (100, 500, 2500)
POWER_REPLICATES = 1000
UNIT_BINS = 50
BUCKET_BINS = 20
PREVIEW_ROWS = 5

# Comparing a group with itself measures each method's false positive rate.
POWER_PAIRS = (
    *EXPERIMENT_PAIRS,
    Pair(EXPERIMENT_PAIR.control, EXPERIMENT_PAIR.control),
)


def sample_per_arm(
    spark: SparkSession,
    data_dir: str,
    dates: DateRange = UNTREATED_WEEK,
    size: int = SAMPLE_SIZE,
    seed: int = SEED,
) -> DataFrame:
    """Sample ``size`` users from each experiment group without replacement, capped at half the group."""
    sampled = resampling.sample_groups(
        units.build_group_units(read_feed(spark, data_dir), dates),
        ["exp_group"],
        size,
        seed,
    )
    return sampled.drop("ctr")


def ctr_histogram_auto(
    spark: SparkSession,
    data_dir: str,
    dates: DateRange = UNTREATED_WEEK,
    groups: Pair = UNTREATED_PAIR,
) -> DataFrame:
    """Compute per-user CTR histograms for two groups on shared bins, choosing the bin count from the data."""
    values = unpivot_metrics(
        units.build_group_units(read_feed(spark, data_dir), dates, groups),
        ["exp_group"],
        ["ctr"],
    )
    return compute_histogram(values, ["metric"], ["exp_group"]).drop("metric")


def aa_resample_pvalues(
    spark: SparkSession,
    data_dir: str,
    dates: DateRange = UNTREATED_WEEK,
    groups: Pair = UNTREATED_PAIR,
    size: int = SAMPLE_SIZE,
    replicates: int = SPLIT_REPLICATES,
    seed: int = SEED,
) -> DataFrame:
    """Return each A/A replicate's p-value and the CTR mean and variance of its two samples, ``a`` and ``b``."""
    test_results = resampling.run_subsample_tests(
        _load_user_ctrs(spark, data_dir, dates, groups), size, replicates, seed
    )
    moment_exprs = [
        "mean_control AS mean_a",
        "mean_treatment AS mean_b",
        "var_control AS var_a",
        "var_treatment AS var_b",
    ]
    return test_results.selectExpr("replicate", "k", *moment_exprs, "p")


def aa_split_check(
    spark: SparkSession,
    data_dir: str,
    dates: DateRange = UNTREATED_WEEK,
    groups: Pair = UNTREATED_PAIR,
    size: int = SAMPLE_SIZE,
    replicates: int = SPLIT_REPLICATES,
    seed: int = SEED,
    output: str | None = None,
    p_bins: int | None = None,
) -> DataFrame:
    """Run repeated A/A tests on samples from two untreated groups. With a valid split, about 5% are significant.

    Writes ``ctr_histogram`` and ``p_histogram``. The latter should be uniform, and uses ``p_bins`` bins or,
    by default, a bin count chosen from the data.
    """
    output = output or new_scratch_path(spark, "split-check")
    ctrs = materialize(_load_user_ctrs(spark, data_dir, dates, groups))

    def run_aa_tests() -> DataFrame:
        test_results = materialize(
            resampling.run_subsample_tests(ctrs, size, replicates, seed)
        )
        write_table(
            compute_histogram(
                unpivot_metrics(test_results, [], ["p"]), ["metric"], bins=p_bins
            ),
            f"{output}/p_histogram",
        )
        return test_results

    test_results, _ = run_concurrently(
        spark,
        run_aa_tests,
        lambda: write_table(
            compute_histogram(ctrs, PAIR_KEYS, ["arm"]), f"{output}/ctr_histogram"
        ),
    )
    size_columns = [
        F.col("units_control").alias("users_a"),
        F.col("units_treatment").alias("users_b"),
        "k",
    ]
    return test_results.groupBy(*size_columns).agg(
        *significance.rejection_aggs(SIGNIFICANCE_LEVEL)
    )


def poisson_bootstrap(
    spark: SparkSession,
    data_dir: str,
    dates: DateRange = EXPERIMENT_WEEK,
    groups: Pair = EXPERIMENT_PAIR,
    replicates: int = BOOTSTRAP_REPLICATES,
    seed: int = SEED,
) -> DataFrame:
    """Run a Poisson bootstrap over users, returning both arms' pooled CTR and their difference per replicate."""
    pair_units = units.build_pair_units(read_feed(spark, data_dir), dates, [groups])
    ctrs = resampling.bootstrap_ctrs(pair_units, PAIR_KEYS, replicates, seed).drop(
        *PAIR_KEYS
    )
    return fill_missing_keys(
        ctrs, spark.range(replicates).selectExpr("int(id) AS replicate")
    )


def resampling_histograms(
    spark: SparkSession,
    data_dir: str,
    dates: DateRange = EXPERIMENT_WEEK,
    groups: Pair = EXPERIMENT_PAIR,
    replicates: int = BOOTSTRAP_REPLICATES,
    untreated_dates: DateRange = UNTREATED_WEEK,
    untreated_groups: Pair = UNTREATED_PAIR,
    split_replicates: int = SPLIT_REPLICATES,
    seed: int = SEED,
) -> DataFrame:
    """Compute separately auto-binned histograms of each arm's bootstrapped CTR, their ``diff`` and the A/A p-values."""

    def run_bootstrap() -> DataFrame:
        ctrs = poisson_bootstrap(spark, data_dir, dates, groups, replicates, seed)
        renamed = ctrs.selectExpr(
            "ctr_control AS control", "ctr_treatment AS treatment", "diff"
        )
        return materialize(unpivot_metrics(renamed, [], renamed.columns, "series"))

    def run_aa_tests() -> DataFrame:
        ctrs = _load_user_ctrs(spark, data_dir, untreated_dates, untreated_groups)
        return resampling.run_subsample_tests(
            ctrs, SAMPLE_SIZE, split_replicates, seed
        ).selectExpr("'aa_p'", "p")

    bootstrapped, p_values = run_concurrently(spark, run_bootstrap, run_aa_tests)
    return compute_histogram(bootstrapped.union(p_values), ["series"], keep_empty=True)


def experiment_power_curves(
    spark: SparkSession,
    data_dir: str,
    dates: DateRange = EXPERIMENT_WEEK,
    pairs: Sequence[Pair] = POWER_PAIRS,
    sizes: Sequence[int] = POWER_SIZES,
    replicates: int = POWER_REPLICATES,
    seed: int = SEED,
) -> DataFrame:
    """Estimate statistical power per pair, method and arm size ``k`` by resampling, to size a follow-up experiment."""
    groups = sorted({group for pair in pairs for group in pair})
    group_units = materialize(
        units.build_group_units(read_feed(spark, data_dir), dates, groups)
    )
    test_results = power.run_resampled_tests(
        group_units, pairs, sizes, replicates, seed
    )
    expected_keys = cross_join_values(
        cross_join_values(units.create_pairs_df(spark, pairs), "k", sorted(set(sizes))),
        "method",
        power.METHODS,
    )
    rejection_counts = test_results.groupBy(expected_keys.columns).agg(
        F.count_if(F.col("p") <= SIGNIFICANCE_LEVEL).alias("significant")
    )
    return fill_missing_keys(
        rejection_counts, expected_keys, ["significant"]
    ).withColumn("power", F.col("significant") / replicates)


def experiment_scorecard(
    spark: SparkSession,
    data_dir: str,
    dates: DateRange = EXPERIMENT_WEEK,
    groups: Pair = EXPERIMENT_PAIR,
    seed: int = SEED,
    output: str | None = None,
) -> DataFrame:
    """Evaluate one A/B test with Welch and Mann-Whitney tests on raw, smoothed and bucketed CTR, plus a bootstrap.

    Writes ``arm_sizes``, ``units_preview``, the transforms' ``histograms``, the ``bootstrap`` replicates, and
    ``bootstrap_histograms`` of both arms' CTR (on shared bins) and of their difference.
    """
    output = output or new_scratch_path(spark, "scorecard")
    pair_df = units.create_pairs_df(spark, [groups])
    pair_units = materialize(
        units.build_pair_units(read_feed(spark, data_dir), dates, [groups])
    )
    preview = pair_units.orderBy("user_id", "arm").limit(PREVIEW_ROWS)
    test_results, confidence_interval, _ = run_concurrently(
        spark,
        lambda: _evaluate_transforms(pair_units, pair_df, output),
        lambda: _evaluate_bootstrap(pair_units, pair_df, seed, output),
        lambda: write_csv(preview, f"{output}/units_preview", ["user_id", "arm"]),
    )
    return test_results.unionByName(
        confidence_interval, allowMissingColumns=True
    ).select("transform", "test", *ARM_SIZE_COLUMNS, "effect", "p", "ci_low", "ci_high")


def linearized_experiment_report(
    spark: SparkSession,
    data_dir: str,
    dates: DateRange = EXPERIMENT_WEEK,
    pairs: Sequence[Pair] = EXPERIMENT_PAIRS,
    output: str | None = None,
) -> DataFrame:
    """Run Welch's t-test on raw CTR and linearized likes for each pair, and write both metrics' ``histograms``."""
    output = output or new_scratch_path(spark, "linearized")
    keys = [*PAIR_KEYS, "metric"]
    pair_units = materialize(
        units.build_pair_units(read_feed(spark, data_dir), dates, pairs)
    )
    values = ratios.compute_ctr_and_linearized_likes(pair_units, PAIR_KEYS)
    write_table(
        compute_histogram(values, keys, ["arm"], UNIT_BINS), f"{output}/histograms"
    )
    expected_keys = cross_join_values(
        units.create_pairs_df(spark, pairs), "metric", ["ctr", "linearized_likes"]
    )
    test_results = fill_missing_keys(
        significance.run_welch_test(values, [*keys, "control_ctr"]),
        expected_keys,
        ARM_SIZE_COLUMNS,
    )
    return test_results.select(
        *keys, "control_ctr", *ARM_SIZE_COLUMNS, "effect", "t", "dof", "p"
    )


def history_adjusted_tests(
    spark: SparkSession,
    data_dir: str,
    before: DateRange = UNTREATED_WEEK,
    during: DateRange = EXPERIMENT_WEEK,
    pairs: Sequence[Pair] = EXPERIMENT_PAIRS,
) -> DataFrame:
    """Run Welch's t-test on linearized likes, without CUPED (``plain``) and with it (``adjusted``).

    The covariate is each user's pre-experiment linearized likes. It explains part of the variance,
    so the adjusted effect has a smaller standard error.
    """
    feed = read_feed(spark, data_dir)
    pre_period = materialize(feed_activity(feed.filter(before.covers())))
    pre_period = pre_period.withColumn(
        "usual_ctr", pre_period.select(pooled_ctr()).scalar()
    )
    covariate = subtract_with_tolerance(
        F.col("likes"), F.col("usual_ctr") * F.col("views")
    )
    values = (
        ratios.with_pooled_ctrs(
            materialize(units.build_pair_units(feed, during, pairs)), PAIR_KEYS
        )
        .select(
            *PAIR_KEYS, "arm", "user_id", ratios.linearized_likes_expr().alias("value")
        )
        .join(pre_period.select("user_id", covariate.alias("habit")), "user_id", "left")
        .fillna(0, "habit")
    )
    adjusted = ratios.with_cuped_adjustment(
        materialize(values), PAIR_KEYS, "habit"
    ).withColumnRenamed("value", "plain")
    test_results = significance.run_welch_test(
        unpivot_metrics(adjusted, [*PAIR_KEYS, "arm"], ["plain", "adjusted"], "method"),
        [*PAIR_KEYS, "method"],
    )
    return test_results.select(
        *PAIR_KEYS, "method", *ARM_SIZE_COLUMNS, "effect", "standard_error", "p"
    )


def _evaluate_transforms(
    pair_units: DataFrame, pair_df: DataFrame, output: str
) -> DataFrame:
    transforms = ["raw", "smoothed", "bucket"]
    keys = [*PAIR_KEYS, "transform"]
    values = materialize(ratios.apply_ctr_transforms(pair_units, PAIR_KEYS, transforms))
    bins = F.when(F.col("transform") == "bucket", BUCKET_BINS).otherwise(UNIT_BINS)
    test_results, _ = run_concurrently(
        pair_units.sparkSession,
        lambda: materialize(significance.run_welch_and_mann_whitney(values, keys)),
        lambda: write_table(
            compute_histogram(values, keys, ["arm"], bins), f"{output}/histograms"
        ),
    )
    filled_results = fill_missing_keys(
        test_results,
        cross_join_values(pair_df, "transform", transforms),
        ARM_SIZE_COLUMNS,
    )
    return filled_results.selectExpr(
        "*", "stack(2, 'welch', welch_p, 'mann_whitney', mann_whitney_p) AS (test, p)"
    )


def _evaluate_bootstrap(
    pair_units: DataFrame, pair_df: DataFrame, seed: int, output: str
) -> DataFrame:
    arm_summary = materialize(
        fill_missing_keys(
            units.summarise_arms(pair_units, PAIR_KEYS), pair_df, ARM_SIZE_COLUMNS
        )
    )
    replicates = materialize(
        resampling.bootstrap_ctrs(pair_units, PAIR_KEYS, BOOTSTRAP_REPLICATES, seed)
    )
    series = unpivot_metrics(
        replicates, [], ["ctr_control", "ctr_treatment", "diff"], "series"
    )
    chart_data = series.withColumn("chart", F.substring_index("series", "_", 1))
    run_concurrently(
        pair_units.sparkSession,
        lambda: write_csv(arm_summary, f"{output}/arm_sizes", PAIR_KEYS),
        lambda: write_table(replicates, f"{output}/bootstrap"),
        lambda: write_table(
            compute_histogram(chart_data, ["chart"], ["series"], UNIT_BINS),
            f"{output}/bootstrap_histograms",
        ),
    )
    return arm_summary.join(
        resampling.compute_percentile_interval(replicates, PAIR_KEYS), PAIR_KEYS, "left"
    ).selectExpr(
        "*",
        "'bootstrap' AS transform",
        "'interval' AS test",
        "ctr_treatment - ctr_control AS effect",
    )


def _load_user_ctrs(
    spark: SparkSession, data_dir: str, dates: DateRange, groups: Pair
) -> DataFrame:
    pair_units = units.build_pair_units(read_feed(spark, data_dir), dates, [groups])
    return pair_units.filter("views > 0").withColumnRenamed("ctr", "value")
