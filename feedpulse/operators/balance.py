"""Chi-square tests for sample ratio mismatch (SRM) and covariate balance between two experiment arms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.functions.tails import chi_square_tail
from feedpulse.operators.joins import join_lookup
from feedpulse.operators.units import ARMS, arm_count_aggs
from feedpulse.scratch import materialize


def with_srm_test(arm_sizes: DataFrame) -> DataFrame:
    """Add ``chi2`` and ``p`` for the null hypothesis that users are split evenly between the arms."""
    with_chi2 = arm_sizes.selectExpr(
        "*",
        "try_divide(pow(n_treatment - n_control, 2), n_treatment + n_control) AS chi2",
    )
    return with_chi2.withColumn("p", chi_square_tail(F.col("chi2"), F.lit(1)))


def homogeneity_test(
    units: DataFrame, group_cols: Sequence[str], category_col: str
) -> DataFrame:
    """Run Pearson's chi-square test of homogeneity on ``category_col`` for comparisons with units in both arms."""
    contingency_table = materialize(
        units.groupBy(*group_cols, category_col).agg(*arm_count_aggs())
    )
    arm_sizes = contingency_table.groupBy(*group_cols).agg(
        *(F.sum(f"n_{arm}").cast("double").alias(arm) for arm in ARMS)
    )
    chi2_term = "pow(n_control * treatment - n_treatment * control, 2) / (control * treatment * (n_control + n_treatment))"
    return (
        join_lookup(
            contingency_table,
            arm_sizes.filter("control > 0 AND treatment > 0"),
            group_cols,
        )
        .groupBy(*group_cols)
        .agg(F.count("*").alias("levels"), F.sum(F.expr(chi2_term)).alias("chi2"))
        .withColumn("p", chi_square_tail(F.col("chi2"), F.col("levels") - 1))
    )
