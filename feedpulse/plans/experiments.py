"""Batch analyses of all registered experiments.

An experiment compares two values of ``exp_group`` over a date range, which is open-ended if the
experiment is still running. Tests list every experiment, with null results where there is no data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.functions.labels import explode_segments
from feedpulse.operators import balance, ratios, significance, units
from feedpulse.operators.crossover import contacts_across_arms, group_switches
from feedpulse.operators.cumulative import linearized_welch_by_date
from feedpulse.operators.guardrails import GUARDRAIL_METRICS, compute_guardrail_metrics
from feedpulse.operators.histograms import compute_histogram
from feedpulse.operators.joins import fill_missing_keys, cross_join_values
from feedpulse.operators.profiles import get_latest_attributes, aggregate_observations
from feedpulse.operators.resampling import bootstrap_ctrs, compute_percentile_interval
from feedpulse.operators.series import unpivot_metrics
from feedpulse.operators.significance import ARM_SIZE_COLUMNS
from feedpulse.operators.units import EXPERIMENT_KEYS
from feedpulse.plans.defaults import SEED
from feedpulse.scratch import materialize
from feedpulse.sources.logs import (
    read_events,
    read_experiments,
    read_feed,
    read_messages,
)
from feedpulse.sources.schemas import ATTRIBUTES

ARM_KEYS = [*EXPERIMENT_KEYS, "arm"]
UNIT_METRICS = ("views", "likes", "ctr")


def experiment_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute likes, views and CTR per experiment, arm and user."""
    return units.build_experiment_units(
        read_feed(spark, data_dir), read_experiments(spark, data_dir)
    )


def arm_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute arm sizes and pooled CTRs, with a chi-square test for sample ratio mismatch against an even split."""
    summary = units.summarise_arms(experiment_units(spark, data_dir), EXPERIMENT_KEYS)
    return balance.with_srm_test(
        fill_missing_keys(
            summary, _read_experiment_ids(spark, data_dir), ARM_SIZE_COLUMNS
        )
    )


def arm_attribute_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether each user attribute has the same distribution in both arms."""
    experiments = read_experiments(spark, data_dir)
    feed = units.filter_to_experiment_dates(read_feed(spark, data_dir), experiments)
    observations = units.assign_experiment_arms(
        aggregate_observations(
            feed, ["exp_group", "event_date", "user_id"], ATTRIBUTES
        ),
        experiments,
    )
    user_attributes = get_latest_attributes(
        observations.drop("event_date"), ["user_id", *ARM_KEYS], ATTRIBUTES
    )
    segments = user_attributes.select(
        *ARM_KEYS, explode_segments(ATTRIBUTES, keep_null=True)
    )
    return balance.homogeneity_test(
        segments, [*EXPERIMENT_KEYS, "dimension"], "dimension_value"
    )


def arm_crossover_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List users assigned to more than one experiment group, with the time of their first switch."""
    return group_switches(read_feed(spark, data_dir))


def experiment_guardrails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test for treatment effects on the guardrail metrics: active days, messages sent and post-experiment retention."""
    experiments = read_experiments(spark, data_dir)
    keys = [*EXPERIMENT_KEYS, "metric"]
    values = compute_guardrail_metrics(
        experiment_units(spark, data_dir), read_events(spark, data_dir), experiments
    )
    expected_keys = cross_join_values(
        experiments.select(*EXPERIMENT_KEYS), "metric", GUARDRAIL_METRICS
    )
    tests = fill_missing_keys(
        significance.run_welch_test(values, keys), expected_keys, ARM_SIZE_COLUMNS
    )
    return significance.with_holm_correction(
        tests.select(*keys, *ARM_SIZE_COLUMNS, "effect", "p"), EXPERIMENT_KEYS
    )


def arm_spillover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure potential treatment spillover as the share of each arm's users messaged by the other arm."""
    messages = read_messages(spark, data_dir)
    experiments = read_experiments(spark, data_dir)
    return contacts_across_arms(
        experiment_units(spark, data_dir), messages, experiments
    )


def welch_t_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare per-user views, likes and CTR between the arms with Welch's t-test."""
    values = unpivot_metrics(experiment_units(spark, data_dir), ARM_KEYS, UNIT_METRICS)
    tests = significance.run_welch_test(values, [*EXPERIMENT_KEYS, "metric"])
    results = fill_missing_keys(
        tests,
        cross_join_values(
            _read_experiment_ids(spark, data_dir), "metric", UNIT_METRICS
        ),
        ARM_SIZE_COLUMNS,
    )
    return results.select(
        *EXPERIMENT_KEYS,
        "metric",
        *ARM_SIZE_COLUMNS,
        "mean_control",
        "mean_treatment",
        "t",
        "dof",
        "p",
    )


def mann_whitney_u(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare per-user views, likes and CTR between the arms with the Mann-Whitney U test."""
    values = unpivot_metrics(experiment_units(spark, data_dir), ARM_KEYS, UNIT_METRICS)
    tests = significance.mann_whitney(values, [*EXPERIMENT_KEYS, "metric"])
    return fill_missing_keys(
        tests,
        cross_join_values(
            _read_experiment_ids(spark, data_dir), "metric", UNIT_METRICS
        ),
        [*ARM_SIZE_COLUMNS, "u"],
    )


def smoothed_ctr(
    spark: SparkSession, data_dir: str, alpha: float = ratios.SMOOTHING_VIEWS
) -> DataFrame:
    """Shrink each user's CTR toward their arm's pooled CTR to reduce noise from users with few views."""
    pooled = ratios.with_pooled_ctrs(
        materialize(experiment_units(spark, data_dir)), EXPERIMENT_KEYS
    )
    return pooled.select(
        *ARM_KEYS,
        "user_id",
        "likes",
        "views",
        "arm_ctr",
        ratios.smoothed_ctr_expr(alpha).alias("smoothed_ctr"),
    )


def linearized_likes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linearize CTR into an additive per-user metric: ``likes - control_ctr * views``."""
    pooled = ratios.with_pooled_ctrs(
        materialize(experiment_units(spark, data_dir)), EXPERIMENT_KEYS
    )
    linearized = ratios.linearized_likes_expr().alias("linearized_likes")
    return pooled.select(
        *ARM_KEYS, "user_id", "likes", "views", "control_ctr", linearized
    )


def bucket_ctr(
    spark: SparkSession, data_dir: str, buckets: int = ratios.NUM_BUCKETS
) -> DataFrame:
    """Hash each arm's users into buckets and compute the pooled CTR per bucket."""
    return ratios.aggregate_by_bucket(
        experiment_units(spark, data_dir), ARM_KEYS, buckets
    )


def transformed_ctr_tests(
    spark: SparkSession,
    data_dir: str,
    transforms: Sequence[str] = ("smoothed", "linearized", "bucket"),
) -> DataFrame:
    """Run Welch and Mann-Whitney tests on transformed CTR. Values equal to nine decimal places are ranked as ties."""
    values = ratios.apply_ctr_transforms(
        materialize(experiment_units(spark, data_dir)), EXPERIMENT_KEYS, transforms
    )
    tests = significance.run_welch_and_mann_whitney(
        values, [*EXPERIMENT_KEYS, "transform"], tie_digits=9
    )
    return fill_missing_keys(
        tests,
        cross_join_values(
            _read_experiment_ids(spark, data_dir), "transform", transforms
        ),
        ARM_SIZE_COLUMNS,
    )


def bootstrap_intervals(
    spark: SparkSession, data_dir: str, replicates: int = 2000, seed: int = SEED
) -> DataFrame:
    """Compute the difference in pooled CTR with its 95% Poisson bootstrap confidence interval."""
    user_metrics = materialize(experiment_units(spark, data_dir))
    intervals = compute_percentile_interval(
        bootstrap_ctrs(user_metrics, EXPERIMENT_KEYS, replicates, seed), EXPERIMENT_KEYS
    )
    effects = units.summarise_arms(user_metrics, EXPERIMENT_KEYS).selectExpr(
        *EXPERIMENT_KEYS, "ctr_treatment - ctr_control AS effect"
    )
    return fill_missing_keys(
        effects.join(intervals.drop("mean_diff"), EXPERIMENT_KEYS),
        _read_experiment_ids(spark, data_dir),
    )


def ctr_delta_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pooled CTR difference, its 95% delta-method confidence interval and the minimum detectable effect."""
    tests = significance.run_pooled_ctr_test(
        experiment_units(spark, data_dir), EXPERIMENT_KEYS
    )
    return fill_missing_keys(tests, _read_experiment_ids(spark, data_dir))


def experiment_histograms(
    spark: SparkSession, data_dir: str, bins: int = 50
) -> DataFrame:
    """Compute histograms of per-user CTR and linearized likes, using the same bins for both arms."""
    values = ratios.compute_ctr_and_linearized_likes(
        materialize(experiment_units(spark, data_dir)), EXPERIMENT_KEYS
    )
    return compute_histogram(values, [*EXPERIMENT_KEYS, "metric"], ["arm"], bins)


def approx_ctr_quantiles(
    spark: SparkSession, data_dir: str, percents: Sequence[int] = (5, 25, 50, 75, 95)
) -> DataFrame:
    """Estimate percentiles of per-user CTR in each arm, using a mergeable sketch with a rank error of 0.1%."""
    estimates = F.percentile_approx(
        "ctr", [percent / 100 for percent in percents], accuracy=1000
    )
    return (
        experiment_units(spark, data_dir)
        .filter("views > 0")
        .groupBy(*ARM_KEYS)
        .agg(
            F.count("*").alias("n"),
            estimates.alias("ctr"),
            F.lit(list(percents)).alias("pct"),
        )
        .select(*ARM_KEYS, "n", F.inline(F.arrays_zip("pct", "ctr")))
        .select(*ARM_KEYS, "pct", "n", "ctr")
    )


def experiment_daily_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative arm sizes, pooled CTRs and Welch's t-test on linearized likes per experiment and date."""
    user_days = units.aggregate_experiment_user_days(
        read_feed(spark, data_dir), read_experiments(spark, data_dir)
    )
    tests = linearized_welch_by_date(user_days, EXPERIMENT_KEYS)
    return tests.select(
        *EXPERIMENT_KEYS,
        "event_date",
        *ARM_SIZE_COLUMNS,
        "ctr_control",
        "ctr_treatment",
        "t",
        "p",
    )


def _read_experiment_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_experiments(spark, data_dir).select(*EXPERIMENT_KEYS)
