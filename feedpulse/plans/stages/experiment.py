"""Intermediate stages of a single experiment's analysis."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.functions.hashing import hash_bucket
from feedpulse.functions.measures import pooled_ctr
from feedpulse.functions.periods import DateRange
from feedpulse.operators import ratios, resampling, significance, units
from feedpulse.operators.histograms import compute_histogram
from feedpulse.operators.joins import cross_join_values
from feedpulse.operators.series import unpivot_metrics
from feedpulse.operators.units import PAIR_KEYS, Pair
from feedpulse.plans import comparisons
from feedpulse.plans.defaults import (
    EXPERIMENT_PAIR,
    EXPERIMENT_PAIRS,
    EXPERIMENT_WEEK,
    SEED,
)
from feedpulse.plans.inspection import log_sql_query
from feedpulse.scratch import materialize
from feedpulse.sources.logs import read_feed

GROUP_CTR_BY_DAY = """
WITH user_days AS (
    SELECT event_date, exp_group, user_id, count_if(action = 'like') AS likes, count_if(action = 'view') AS views
    FROM {db}.feed_actions
    WHERE event_date >= :first_date AND event_date <= :last_date AND exp_group IS NOT NULL
    GROUP BY ALL
)
SELECT event_date, exp_group, count(*) AS users, try_divide(sum(likes), sum(views)) AS ctr
FROM user_days
GROUP BY ALL
"""


def exposed_feed(
    spark: SparkSession,
    data_dir: str,
    dates: DateRange = EXPERIMENT_WEEK,
    groups: Pair = EXPERIMENT_PAIR,
) -> DataFrame:
    """Filter feed events to the experiment's dates and groups."""
    return units.filter_exposures(read_feed(spark, data_dir), dates, groups)


def group_ctr_by_day(
    spark: SparkSession, data_dir: str, dates: DateRange = EXPERIMENT_WEEK
) -> DataFrame:
    """Compute daily users and pooled CTR per group, using a SQL query that analysts can copy and adapt."""
    parameters = {"first_date": dates.first, "last_date": dates.last}
    return log_sql_query(spark, data_dir, GROUP_CTR_BY_DAY, parameters=parameters)


def user_ctrs(
    spark: SparkSession, data_dir: str, dates: DateRange = EXPERIMENT_WEEK
) -> DataFrame:
    """Compute likes, views and CTR per experiment group and user."""
    return units.build_group_units(read_feed(spark, data_dir), dates)


def units_preview(
    spark: SparkSession, data_dir: str, dates: DateRange = EXPERIMENT_WEEK
) -> DataFrame:
    """Return the first few experiment units, ordered by group and user, for manual inspection."""
    return (
        user_ctrs(spark, data_dir, dates)
        .orderBy("exp_group", "user_id")
        .limit(comparisons.PREVIEW_ROWS)
    )


def group_sizes(
    spark: SparkSession, data_dir: str, dates: DateRange = EXPERIMENT_WEEK
) -> DataFrame:
    """Count the users in each group."""
    return (
        user_ctrs(spark, data_dir, dates)
        .groupBy("exp_group")
        .agg(F.count("*").alias("users"))
    )


def group_ctrs(
    spark: SparkSession, data_dir: str, dates: DateRange = EXPERIMENT_WEEK
) -> DataFrame:
    """Compute each group's pooled CTR and mean per-user CTR. The latter gives low-activity users more weight."""
    groups = user_ctrs(spark, data_dir, dates).groupBy("exp_group")
    return groups.agg(
        pooled_ctr().alias("global_ctr"), F.avg("ctr").alias("mean_user_ctr")
    )


def group_histograms(
    spark: SparkSession,
    data_dir: str,
    dates: DateRange = EXPERIMENT_WEEK,
    bins: int = comparisons.UNIT_BINS,
) -> DataFrame:
    """Compute histograms of per-user views, likes and CTR, using the same bins for all groups."""
    metric_values = unpivot_metrics(
        user_ctrs(spark, data_dir, dates), ["exp_group"], ["views", "likes", "ctr"]
    )
    return compute_histogram(metric_values, ["metric"], ["exp_group"], bins)


def smoothed_units(
    spark: SparkSession,
    data_dir: str,
    dates: DateRange = EXPERIMENT_WEEK,
    pairs: Sequence[Pair] = EXPERIMENT_PAIRS,
) -> DataFrame:
    """Return each unit's raw and smoothed CTR."""
    units_df = ratios.with_pooled_ctrs(
        _load_pair_units(spark, data_dir, dates, pairs), PAIR_KEYS
    )
    return units_df.select(
        *PAIR_KEYS,
        "arm",
        "user_id",
        "ctr",
        ratios.smoothed_ctr_expr().alias("smoothed_ctr"),
    )


def smoothed_tests(
    spark: SparkSession,
    data_dir: str,
    dates: DateRange = EXPERIMENT_WEEK,
    pairs: Sequence[Pair] = EXPERIMENT_PAIRS,
) -> DataFrame:
    """Run Welch's t-test and the Mann-Whitney U test on smoothed CTR."""
    smoothed_ctrs = smoothed_units(spark, data_dir, dates, pairs).withColumnRenamed(
        "smoothed_ctr", "value"
    )
    return significance.run_welch_and_mann_whitney(smoothed_ctrs, PAIR_KEYS)


def linearized_units(
    spark: SparkSession,
    data_dir: str,
    dates: DateRange = EXPERIMENT_WEEK,
    pairs: Sequence[Pair] = EXPERIMENT_PAIRS,
) -> DataFrame:
    """Return each unit's CTR and linearized likes."""
    units_df = ratios.with_pooled_ctrs(
        _load_pair_units(spark, data_dir, dates, pairs), PAIR_KEYS
    )
    return units_df.select(
        *PAIR_KEYS,
        "arm",
        "user_id",
        "ctr",
        ratios.linearized_likes_expr().alias("linearized_likes"),
    )


def linearization_gain(
    spark: SparkSession,
    data_dir: str,
    dates: DateRange = EXPERIMENT_WEEK,
    pairs: Sequence[Pair] = EXPERIMENT_PAIRS,
) -> DataFrame:
    """Compare Welch's t-test on raw CTR and linearized likes, and flag whether linearization improves sensitivity."""
    metrics = ["ctr", "linearized_likes"]
    metric_values = unpivot_metrics(
        linearized_units(spark, data_dir, dates, pairs), [*PAIR_KEYS, "arm"], metrics
    )
    tests = (
        significance.run_welch_test(metric_values, [*PAIR_KEYS, "metric"])
        .groupBy(*PAIR_KEYS)
        .pivot("metric", metrics)
    )
    pivoted_results = tests.agg(F.max("t").alias("t"), F.max("p").alias("p"))
    return pivoted_results.withColumn(
        "is_more_sensitive", F.abs("linearized_likes_t") > F.abs("ctr_t")
    )


def user_buckets(
    spark: SparkSession, data_dir: str, buckets: int = ratios.NUM_BUCKETS
) -> DataFrame:
    """Assign each feed user to a hash bucket."""
    users = read_feed(spark, data_dir).select("user_id").distinct()
    return users.withColumn("bucket", hash_bucket("user_id", buckets))


def group_buckets(
    spark: SparkSession,
    data_dir: str,
    dates: DateRange = EXPERIMENT_WEEK,
    buckets: int = ratios.NUM_BUCKETS,
) -> DataFrame:
    """Compute pooled CTR per group and hash bucket."""
    return ratios.aggregate_by_bucket(
        user_ctrs(spark, data_dir, dates), ["exp_group"], buckets
    )


def bucket_tests(
    spark: SparkSession,
    data_dir: str,
    dates: DateRange = EXPERIMENT_WEEK,
    pairs: Sequence[Pair] = EXPERIMENT_PAIRS,
) -> DataFrame:
    """Run Welch's t-test and the Mann-Whitney U test on bucket-level CTR."""
    buckets = materialize(
        units.assign_pair_arms(group_buckets(spark, data_dir, dates), pairs)
    )
    return significance.run_welch_and_mann_whitney(
        buckets.withColumnRenamed("bucket_ctr", "value"), PAIR_KEYS
    )


def bootstrap_difference(
    spark: SparkSession,
    data_dir: str,
    dates: DateRange = EXPERIMENT_WEEK,
    groups: Pair = EXPERIMENT_PAIR,
    seed: int = SEED,
) -> DataFrame:
    """Compute the mean, 95% confidence interval and sign of the bootstrapped difference in pooled CTR."""
    return resampling.compute_percentile_interval(
        comparisons.poisson_bootstrap(spark, data_dir, dates, groups, seed=seed), []
    )


def false_positive_rates(
    spark: SparkSession,
    data_dir: str,
    levels: Sequence[float] = (0.01, 0.05, 0.1),
    seed: int = SEED,
) -> DataFrame:
    """Compute the A/A false positive rate at each significance level. Each rate should be close to its level."""
    tests = cross_join_values(
        comparisons.aa_resample_pvalues(spark, data_dir, seed=seed), "level", levels
    )
    return tests.groupBy("level").agg(*significance.rejection_aggs(F.col("level")))


def _load_pair_units(
    spark: SparkSession, data_dir: str, dates: DateRange, pairs: Sequence[Pair]
) -> DataFrame:
    return materialize(units.build_pair_units(read_feed(spark, data_dir), dates, pairs))
