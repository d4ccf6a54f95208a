"""Cumulative experiment significance tests as of the end of each day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.operators.significance import ROUNDING_TOLERANCE, with_welch_test
from feedpulse.operators.units import ARMS

_PRODUCT_PAIRS = (("likes", "likes"), ("likes", "views"), ("views", "views"))


def linearized_welch_by_date(
    unit_days: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Run Welch's t-test on the units' cumulative linearized likes as of each active date."""
    pooled_ctrs = (f"try_divide(likes_{arm}, views_{arm}) AS ctr_{arm}" for arm in ARMS)
    moments = (moment for arm in ARMS for moment in _linearized_moments(arm))
    return with_welch_test(
        _running_sums(unit_days, group_cols)
        .selectExpr("*", *pooled_ctrs)
        .selectExpr("*", *moments)
    )


def _running_sums(unit_days: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the running unit count and sums of cumulative likes, views and their products per date and arm.

    Each unit-day contributes only its delta to the sums, so units need no rows for inactive days. The products
    use exact decimals to avoid catastrophic cancellation, as variance is a small difference between large sums.
    """
    unit_window = Window.partitionBy(*group_cols, "arm", "user_id").orderBy(
        "event_date"
    )
    cumulative_cols = {
        f"{name}_so_far": F.sum(name).over(unit_window).cast("decimal(13, 0)")
        for name in ("likes", "views")
    }
    deltas = {"n": "int(is_first_day)", "likes": "likes", "views": "views"} | {
        f"{x}_{y}": f"{x}_so_far * {y}_so_far - ({x}_so_far - {x}) * ({y}_so_far - {y})"
        for x, y in _PRODUCT_PAIRS
    }
    sum_exprs = {
        f"{name}_{arm}": f"sum(if(arm = '{arm}', {delta}, 0))"
        for name, delta in deltas.items()
        for arm in ARMS
    }
    group_window = Window.partitionBy(*group_cols).orderBy("event_date")
    return (
        unit_days.withColumns(
            {"is_first_day": F.row_number().over(unit_window) == 1, **cumulative_cols}
        )
        .groupBy(*group_cols, "event_date")
        .agg(*(F.expr(sum_expr).alias(name) for name, sum_expr in sum_exprs.items()))
        .select(
            *group_cols,
            "event_date",
            *(F.sum(name).over(group_window).alias(name) for name in sum_exprs),
        )
    )


def _linearized_moments(arm: str) -> list[str]:
    """Return SQL expressions for the mean and variance of ``likes - ctr_control * views`` in an arm."""
    # Each term is a sample variance or covariance scaled by n(n - 1).
    scaled_var_likes, scaled_cov, scaled_var_views = (
        f"double(n_{arm} * {x}_{y}_{arm} - CAST({x}_{arm} AS decimal(18, 0)) * {y}_{arm})"
        for x, y in _PRODUCT_PAIRS
    )
    variance_terms = (
        f"({scaled_var_likes} + ctr_control * ctr_control * {scaled_var_views})"
    )
    scaled_variance = f"({variance_terms} - 2 * ctr_control * {scaled_cov})"
    thresholded_variance = f"if({scaled_variance} > {ROUNDING_TOLERANCE} * {variance_terms}, {scaled_variance}, 0)"
    return [
        f"try_divide(likes_{arm} - ctr_control * views_{arm}, n_{arm}) AS mean_{arm}",
        f"try_divide({thresholded_variance}, n_{arm} * (n_{arm} - 1D)) AS var_{arm}",
    ]
