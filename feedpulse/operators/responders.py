"""Responder analysis: per-user CTR shifts and segments with heterogeneous treatment effects."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.functions.labels import label_sql
from feedpulse.functions.measures import LIKE, VIEW
from feedpulse.functions.periods import DateRange
from feedpulse.operators.joins import join_lookup
from feedpulse.operators.ordering import get_top_n_per_group
from feedpulse.operators.significance import ARM_SIZE_COLUMNS, run_welch_test
from feedpulse.scratch import materialize

# Number of standard errors of a segment's effect attributed to sampling noise.
_Z_THRESHOLD = 2


def compute_ctr_shifts(
    events: DataFrame, before: DateRange, during: DateRange
) -> DataFrame:
    """Compute per-period counts and the change in CTR for each group and user with views in both periods."""
    count_aggs = [
        F.count_if(dates.covers() & (F.col("action") == action)).alias(
            f"{name}_{period}"
        )
        for period, dates in (("before", before), ("during", during))
        for name, action in (("views", VIEW), ("likes", LIKE))
    ]
    # Cross-multiply instead of dividing so that rounding error cannot affect the direction.
    cross_diff = F.expr(
        "CAST(likes_during AS decimal(18, 0)) * views_before - CAST(likes_before AS decimal(18, 0)) * views_during"
    )
    return (
        events.filter(
            F.col("exp_group").isNotNull() & (before.covers() | during.covers())
        )
        .groupBy("exp_group", "user_id")
        .agg(*count_aggs)
        .filter("views_before > 0 AND views_during > 0")
        .withColumn(
            "ctr_shift",
            F.expr("likes_during / views_during - likes_before / views_before"),
        )
        .withColumn(
            "direction",
            F.when(cross_diff > 0, "up").when(cross_diff < 0, "down").otherwise("same"),
        )
    )


def discover_segments(
    values: DataFrame,
    attributes: Sequence[str],
    max_depth: int,
    min_units: int,
    top_n: int,
    seed: int,
) -> DataFrame:
    """Find the ``top_n`` segments of up to ``max_depth`` attributes for each direction of the effect on ``value``.

    Searching many segments produces false positives, so users are hash-split into discovery and holdout
    halves. The discovery half ranks segments by absolute effect minus two standard errors, keeping only
    those where this lower bound is positive. The independent holdout half provides ``check_effect`` and
    ``check_p``. A uniform treatment effect gives an empty result.
    """
    conditions = {name: f"concat('{name}=', {label_sql(name)})" for name in attributes}
    rules_sql = ", ".join(
        f"array({', '.join(combination)})"
        for depth in range(max_depth + 1)
        for combination in combinations(conditions.values(), depth)
    )
    memberships = values.selectExpr(
        f"explode(array({rules_sql})) AS rule",
        f"pmod(xxhash64({seed:d}, user_id), 2) = 1 AS is_check",
        "arm",
        "value",
    )
    tests = materialize(
        run_welch_test(memberships, ["rule", "is_check"]).withColumn(
            "key", F.to_json("rule")
        )
    )
    candidates = tests.filter(
        ~F.col("is_check")
        & (F.least(*ARM_SIZE_COLUMNS) >= min_units)
        & (F.col("t") != 0)
    ).selectExpr(
        "rule",
        "key",
        *ARM_SIZE_COLUMNS,
        "effect",
        "standard_error",
        "if(t > 0, 'up', 'down') AS direction",
    )
    effect_lower_bound = F.round(
        F.abs("effect") - _Z_THRESHOLD * F.col("standard_error"), 9
    )
    holdout_tests = tests.filter("is_check").selectExpr(
        "key",
        "n_control + n_treatment AS check_units",
        "effect AS check_effect",
        "p AS check_p",
    )
    segments = _prune_redundant_segments(candidates).filter(
        (F.size("rule") > 0) & (effect_lower_bound > 0)
    )
    return (
        get_top_n_per_group(
            segments, ["direction"], [effect_lower_bound.desc(), "key"], top_n
        )
        .join(holdout_tests, "key", "left")
        .selectExpr(
            "direction",
            "place",
            "array_join(rule, ' and ') AS segment",
            "size(rule) AS conditions",
            *ARM_SIZE_COLUMNS,
            "effect",
            "standard_error",
            "coalesce(check_units, 0) AS check_units",
            "check_effect",
            "check_p",
        )
    )


def _prune_redundant_segments(segments: DataFrame) -> DataFrame:
    """Keep a segment only if dropping any one of its conditions would significantly weaken its effect.

    A segment is a subset of its parent, so the variance of their difference is the difference of their variances.
    """
    parent_keys_sql = "explode(transform(rule, condition -> to_json(array_remove(rule, condition)))) AS wider_key"
    parents = segments.selectExpr(
        "key AS wider_key", "effect AS wider_effect", "standard_error AS wider_error"
    )
    diff_std_error_sql = (
        "sqrt(greatest(pow(standard_error, 2) - pow(wider_error, 2), 0))"
    )
    redundant = join_lookup(
        segments.selectExpr("*", parent_keys_sql), parents, ["wider_key"]
    ).filter(
        f"sign(effect) * (effect - wider_effect) <= {_Z_THRESHOLD} * {diff_std_error_sql} + 1e-9"
    )
    return segments.join(redundant.select("key"), "key", "left_anti")
