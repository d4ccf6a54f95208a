"""Two-sample tests, computed as aggregations so that any number of comparisons run in one query plan.

``values`` contains the ``by`` keys of a comparison, ``arm`` and ``value``; null values are ignored.
Effects and signs are always treatment minus control, and p-values are two-sided.
"""

from __future__ import annotations

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.functions.measures import (
    subtract_with_tolerance,
    round_half_even,
    totals,
)
from feedpulse.functions.tails import student_t_p_value, normal_two_sided_p_value
from feedpulse.operators.units import ARMS, arm_count_aggs, arm_ctr_aggs, in_arm

ARM_SIZE_COLUMNS = ("n_control", "n_treatment")

# Relative tolerance below which a difference of two sums of squares is treated as rounding error.
ROUNDING_TOLERANCE = 1e-15


def moment_aggs(value_col: str = "value") -> list[Column]:
    """Return the aggregates ``n_<arm>``, ``mean_<arm>`` and ``var_<arm>`` (sample variance) for both arms."""
    aggs = []
    for arm in ARMS:
        arm_value = in_arm(arm, value_col)
        # Zero the variance when values differ only by rounding error, so no test runs on floating-point noise.
        has_variance = (
            subtract_with_tolerance(F.max(arm_value), F.min(arm_value)) > 0
        ).cast("int")
        aggs += [
            F.count(arm_value).alias(f"n_{arm}"),
            F.avg(arm_value).alias(f"mean_{arm}"),
            (F.var_samp(arm_value) * has_variance).alias(f"var_{arm}"),
        ]
    return aggs


def with_welch_test(summary: DataFrame) -> DataFrame:
    """Add ``effect``, its ``standard_error``, ``t``, ``dof`` and ``p`` to rows aggregated with :func:`moment_aggs`.

    The last three are null if an arm has fewer than two values or both arms have zero variance.
    """
    control_term, treatment_term = (f"try_divide(var_{arm}, n_{arm})" for arm in ARMS)
    return summary.selectExpr(
        "*",
        "mean_treatment - mean_control AS effect",
        f"sqrt({control_term} + {treatment_term}) AS standard_error",
        f"try_divide(mean_treatment - mean_control, sqrt({control_term} + {treatment_term})) AS t",
        f"""try_divide(
                pow({control_term} + {treatment_term}, 2),
                try_divide(pow({control_term}, 2), n_control - 1) + try_divide(pow({treatment_term}, 2), n_treatment - 1)
            ) AS dof""",
    ).withColumn("p", student_t_p_value(F.col("t"), F.col("dof")))


def run_welch_test(values: DataFrame, by: Sequence[str]) -> DataFrame:
    """Run Welch's t-test, which compares means without assuming equal variances."""
    return with_welch_test(values.groupBy(*by).agg(*moment_aggs()))


def mann_whitney(values: DataFrame, by: Sequence[str]) -> DataFrame:
    """Run the Mann-Whitney U test, using the normal approximation with tie and continuity corrections.

    ``u`` counts the pairs in which the treatment value is greater, plus half of the tied pairs. Value
    counts are range-partitioned, and pairs are counted separately within and across partitions,
    so no single task ranks a whole comparison.
    """
    value_counts = (
        values.filter("value IS NOT NULL")
        .groupBy(*by, "value")
        .agg(*arm_count_aggs())
        .repartitionByRange(*by, "value")
        .selectExpr(
            "*",
            "spark_partition_id() AS range",
            "n_control / 2 * n_treatment AS u",
            "pow(n_control + n_treatment, 3) - (n_control + n_treatment) AS ties",
            "1L AS levels",
        )
    )
    variance_sql = """double(n_control) * n_treatment / 12 * (
        n_control + n_treatment + 1 - ties / (n_control + n_treatment) / (n_control + n_treatment - 1))"""
    z = F.expr(f"(abs(u - n_control / 2 * n_treatment) - 0.5D) / sqrt({variance_sql})")
    return (
        _count_pairs(_count_pairs(value_counts, [*by, "range"], "value"), by, "range")
        .withColumn(
            "z", F.when(F.expr("n_control > 0 AND n_treatment > 0 AND levels > 1"), z)
        )
        .select(
            *by,
            *ARM_SIZE_COLUMNS,
            "u",
            "z",
            normal_two_sided_p_value(F.col("z")).alias("p"),
        )
    )


def run_welch_and_mann_whitney(
    values: DataFrame, by: Sequence[str], tie_digits: int | None = None
) -> DataFrame:
    """Return the arm sizes, the difference in means, ``welch_p`` and ``mann_whitney_p``. ``values`` is read twice.

    If ``tie_digits`` is set, values that are equal when rounded to that many decimals tie in the rank test.
    """
    rank_input = (
        values
        if tie_digits is None
        else values.withColumn("value", round_half_even(F.col("value"), tie_digits))
    )
    welch = run_welch_test(values, by).select(
        *by, *ARM_SIZE_COLUMNS, "effect", F.col("p").alias("welch_p")
    )
    return welch.join(
        mann_whitney(rank_input, by).select(*by, F.col("p").alias("mann_whitney_p")),
        list(by),
        "left",
    )


def run_pooled_ctr_test(
    units: DataFrame, by: Sequence[str], alpha: float = 0.05, power: float = 0.8
) -> DataFrame:
    """Test the difference in pooled CTR using the delta method (Deng, Knoblich and Lu, KDD 2018).

    Approximates the bootstrap confidence interval with a single aggregation. ``detectable_effect`` is the
    minimum detectable effect (MDE) at the given ``power`` for the observed arm sizes and variances.
    """
    variances = []
    for arm in ARMS:
        likes = in_arm(arm, "likes")
        views = in_arm(arm, "views")
        ctr = F.try_divide(F.sum(likes), F.sum(views))
        var_sum = F.var_samp(likes) + ctr * ctr * F.var_samp(views)
        residual_var = var_sum - 2 * ctr * F.covar_samp(likes, views)
        clamped_var = F.when(residual_var <= ROUNDING_TOLERANCE * var_sum, 0).otherwise(
            residual_var
        )
        variances.append(
            F.try_divide(clamped_var * F.count(views), F.pow(F.sum(views), 2))
        )
    z_critical = NormalDist().inv_cdf(1 - alpha / 2)
    std_error = F.col("standard_error")
    effect = F.col("effect")
    return (
        units.groupBy(*by)
        .agg(
            *arm_ctr_aggs(), F.sqrt(variances[0] + variances[1]).alias("standard_error")
        )
        .selectExpr(*by, "ctr_treatment - ctr_control AS effect", "standard_error")
        .withColumns(
            {
                "ci_low": effect - z_critical * std_error,
                "ci_high": effect + z_critical * std_error,
                "p": normal_two_sided_p_value(F.try_divide(F.abs(effect), std_error)),
                "detectable_effect": (z_critical + NormalDist().inv_cdf(power))
                * std_error,
            }
        )
    )


def with_holm_correction(tests: DataFrame, family_keys: Sequence[str]) -> DataFrame:
    """Add ``p_holm``: ``p`` adjusted by Holm's step-down method within each small family of tests, ignoring nulls."""
    family_window = Window.partitionBy(*family_keys)
    rank_window = family_window.orderBy(F.asc_nulls_last("p"))
    scaled_p = F.col("p") * (
        F.count("p").over(family_window) - F.rank().over(rank_window) + 1
    )
    adjusted_p = F.when(
        F.col("p").isNotNull(), F.least(F.max("p_holm").over(rank_window), F.lit(1.0))
    )
    return tests.withColumn("p_holm", scaled_p).withColumn("p_holm", adjusted_p)


def rejection_aggs(alpha: float | Column) -> list[Column]:
    """Return aggregates over repeated tests: the total count, and the count and percentage with ``p <= alpha``."""
    n_significant = F.count_if(F.col("p") <= alpha)
    return [
        F.count("*").alias("replicates"),
        n_significant.alias("significant"),
        F.try_divide(100 * n_significant, F.count("*")).alias("pct_significant"),
    ]


def _count_pairs(blocks: DataFrame, by: Sequence[str], order_col: str) -> DataFrame:
    """Merge sorted blocks of values, adding to ``u`` the pairs whose control value is in an earlier block."""
    running_window = (
        Window.partitionBy(*by)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    preceding_controls = (
        F.sum("n_control").over(running_window) - F.col("n_control")
    ).cast("double")
    pair_counts = blocks.withColumn(
        "u", F.col("u") + preceding_controls * F.col("n_treatment")
    )
    return pair_counts.groupBy(*by).agg(
        *totals(*ARM_SIZE_COLUMNS, "u", "ties", "levels")
    )
