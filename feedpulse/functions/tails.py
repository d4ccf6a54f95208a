"""Tail probabilities computed with the Apache Commons Math library that ships with Spark.

The calls use reflection, so they are intended for aggregated rows. A null argument returns null.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def student_t_p_value(t: Column, dof: Column) -> Column:
    """Return the two-sided p-value of ``t`` under Student's t-distribution with ``dof`` degrees of freedom."""
    return _call_special_function(
        "Beta", "regularizedBeta", dof / (dof + t * t), dof / 2, F.lit(0.5)
    )


def normal_two_sided_p_value(z: Column) -> Column:
    """Return twice the standard normal upper-tail probability of ``z``, capped at 1."""
    return F.when(z <= 0, 1.0).otherwise(
        _call_special_function("Erf", "erfc", z / math.sqrt(2))
    )


def chi_square_tail(statistic: Column, dof: Column) -> Column:
    """Return the chi-square upper-tail probability of ``statistic``, or null if ``dof`` is not positive."""
    return F.when(
        dof > 0,
        _call_special_function("Gamma", "regularizedGammaQ", dof / 2, statistic / 2),
    )


def binomial_cdf(successes: Column, trials: Column, success_prob: Column) -> Column:
    """Return the exact probability of at most ``successes`` under Binomial(``trials``, ``success_prob``)."""
    lower_tail = _call_special_function(
        "Beta", "regularizedBeta", 1 - success_prob, trials - successes, successes + 1
    )
    return F.when(successes >= trials, 1.0).otherwise(lower_tail)


def _call_special_function(class_name: str, method: str, *args: Column) -> Column:
    double_args = [arg.cast("double") for arg in args]
    result = F.reflect(
        F.lit(f"org.apache.commons.math3.special.{class_name}"),
        F.lit(method),
        *double_args,
    )
    all_non_null = sum(double_args[1:], double_args[0]).isNotNull()
    return F.when(all_non_null, result.cast("double"))
