"""Heterogeneous treatment effect analyses: identify users who responded positively or negatively."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.functions.labels import explode_segments
from feedpulse.functions.measures import ctr
from feedpulse.functions.periods import DateRange
from feedpulse.operators import fitting, responders, scoring, significance, units
from feedpulse.operators.profiles import aggregate_activity_with_profiles
from feedpulse.operators.segments import SEGMENT_KEYS
from feedpulse.operators.units import Pair
from feedpulse.plans.defaults import (
    EXPERIMENT_PAIR,
    EXPERIMENT_WEEK,
    SEED,
    SIGNIFICANCE_LEVEL,
    UNTREATED_WEEK,
)
from feedpulse.scratch import materialize, new_scratch_path
from feedpulse.sources.logs import read_feed
from feedpulse.sources.outputs import write_csv
from feedpulse.sources.schemas import ATTRIBUTES

# Hold out one in every N users from training to measure model error.
HOLDOUT_MODULUS = 5


def experiment_segment_effects(
    spark: SparkSession,
    data_dir: str,
    dates: DateRange = EXPERIMENT_WEEK,
    groups: Pair = EXPERIMENT_PAIR,
) -> DataFrame:
    """Estimate the treatment effect on per-user CTR for each attribute value. The p-values are unadjusted."""
    segment_ctrs = _load_ctrs_with_profiles(spark, data_dir, dates, groups).select(
        explode_segments(ATTRIBUTES), "arm", "value"
    )
    return significance.run_welch_test(segment_ctrs, SEGMENT_KEYS).select(
        *SEGMENT_KEYS, *significance.ARM_SIZE_COLUMNS, "effect", "p"
    )


def responder_segment_discovery(
    spark: SparkSession,
    data_dir: str,
    dates: DateRange = EXPERIMENT_WEEK,
    groups: Pair = EXPERIMENT_PAIR,
    depth: int = 3,
    min_units: int = 10,
    top: int = 10,
    seed: int = SEED,
) -> DataFrame:
    """Find the attribute combinations whose CTR the treatment raises or lowers most, bucketing age by decade.

    Segments are discovered on half of the users and validated on the rest. A segment is ``confirmed`` if the
    validation effect has the same sign and is significant at 5% after Bonferroni correction for ``2 * top`` tests.
    """
    decade = F.floor(F.col("age") / 10) * 10
    user_ctrs = _load_ctrs_with_profiles(spark, data_dir, dates, groups).withColumn(
        "age", F.concat(decade, F.lit(".."), decade + 9)
    )
    segments = responders.discover_segments(
        user_ctrs, ATTRIBUTES, depth, min_units, top, seed
    )
    is_confirmed = (F.col("check_effect") * F.col("effect") > 0) & (
        F.col("check_p") <= SIGNIFICANCE_LEVEL / (2 * top)
    )
    return segments.withColumn("confirmed", is_confirmed.eqNullSafe(True))


def user_ctr_shift(
    spark: SparkSession,
    data_dir: str,
    before: DateRange = UNTREATED_WEEK,
    during: DateRange = EXPERIMENT_WEEK,
) -> DataFrame:
    """Compare each user's CTR during the experiment with their pre-experiment CTR."""
    return responders.compute_ctr_shifts(read_feed(spark, data_dir), before, during)


def ctr_fall_model(
    spark: SparkSession,
    data_dir: str,
    before: DateRange = UNTREATED_WEEK,
    during: DateRange = EXPERIMENT_WEEK,
    group: int = EXPERIMENT_PAIR.treatment,
    output: str | None = None,
) -> DataFrame:
    """Score each treated user's likelihood of a CTR drop from their pre-experiment attributes.

    Writes feature importances to ``<output>/influence``, and training and holdout MSE to ``<output>/errors``.
    """
    output = output or new_scratch_path(spark, "fall-model")
    feed = read_feed(spark, data_dir).filter(F.col("exp_group") == group)
    outcomes = responders.compute_ctr_shifts(feed, before, during).selectExpr(
        "user_id",
        "direction = 'down' AS fell",
        f"user_id % {HOLDOUT_MODULUS} = 0 AS held_out",
    )
    attributes = aggregate_activity_with_profiles(
        feed.filter(before.covers()), ["user_id"], ATTRIBUTES
    ).drop("views", "likes")
    scored = materialize(
        scoring.score_by_attributes(outcomes.join(attributes, "user_id"), "fell")
    )
    write_csv(
        scoring.compute_attribute_importance(scored),
        f"{output}/influence",
        ["attribute"],
    )
    write_csv(
        scoring.compute_score_mse(scored, "fell"), f"{output}/errors", ["held_out"]
    )
    return scored.select("user_id", "fell", "held_out", "score")


def smoothing_prior_fit(
    spark: SparkSession, data_dir: str, dates: DateRange = EXPERIMENT_WEEK
) -> DataFrame:
    """Estimate the CTR smoothing strength ``alpha`` per experiment group with a beta-binomial fit."""
    return fitting.fit_beta_binomial(
        fitting.binomial_counts(
            units.build_group_units(read_feed(spark, data_dir), dates)
        )
    )


def ctr_mixture_fit(
    spark: SparkSession, data_dir: str, dates: DateRange = EXPERIMENT_WEEK
) -> DataFrame:
    """Fit a binomial mixture with low-CTR and high-CTR components to each group's users."""
    return fitting.fit_binomial_mixture(
        fitting.binomial_counts(
            units.build_group_units(read_feed(spark, data_dir), dates)
        )
    )


def _load_ctrs_with_profiles(
    spark: SparkSession, data_dir: str, dates: DateRange, groups: Pair
) -> DataFrame:
    """Load experiment units that have views, with their latest attributes and their CTR as ``value``."""
    exposures = units.filter_exposures(read_feed(spark, data_dir), dates, groups)
    viewers = aggregate_activity_with_profiles(
        exposures, ["user_id", "exp_group"], ATTRIBUTES
    ).filter("views > 0")
    return units.assign_pair_arms(viewers, [groups]).withColumn("value", ctr())
