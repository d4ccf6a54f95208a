"""Transforms that convert CTR, a ratio metric, into observations suitable for two-sample tests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedpulse.functions.hashing import hash_bucket
from feedpulse.functions.measures import ctr, subtract_with_tolerance, totals
from feedpulse.operators.joins import join_lookup
from feedpulse.operators.series import unpivot_metrics
from feedpulse.operators.units import CONTROL, arm_ctr_aggs

SMOOTHING_VIEWS = 5.0
NUM_BUCKETS = 50


def with_pooled_ctrs(units: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add the pooled CTR of each unit's own arm (``arm_ctr``) and of its control arm (``control_ctr``).

    ``units`` is read twice, so materialize it first.
    """
    joined = join_lookup(units, units.groupBy(*by).agg(*arm_ctr_aggs()), by)
    arm_ctr = F.when(F.col("arm") == CONTROL, F.col("ctr_control")).otherwise(
        F.col("ctr_treatment")
    )
    return joined.select(
        *units.columns,
        arm_ctr.alias("arm_ctr"),
        F.col("ctr_control").alias("control_ctr"),
    )


def smoothed_ctr_expr(alpha: float = SMOOTHING_VIEWS) -> Column:
    """Return a unit's CTR smoothed with ``alpha`` pseudo-views at its arm's CTR, to stabilize users with few views."""
    return F.try_divide(
        F.col("likes") + alpha * F.col("arm_ctr"), F.col("views") + alpha
    )


def linearized_likes_expr() -> Column:
    """Return a unit's likes minus the likes expected at the control CTR (Budylin et al., WSDM 2018)."""
    return subtract_with_tolerance(
        F.col("likes"), F.col("control_ctr") * F.col("views")
    )


def with_cuped_adjustment(
    values: DataFrame, by: Sequence[str], covariate: str
) -> DataFrame:
    """Add ``adjusted``: ``value`` minus the component predicted by a pre-experiment ``covariate`` (CUPED).

    The treatment cannot affect the covariate, so the adjustment reduces variance without biasing the
    effect estimate (Deng et al., WSDM 2013). ``values`` is read twice.
    """
    coefficients = values.groupBy(*by).agg(
        F.coalesce(F.regr_slope("value", covariate), F.lit(0.0)).alias("_slope"),
        F.avg(covariate).alias("_centre"),
    )
    predicted = F.col("_slope") * subtract_with_tolerance(
        F.col(covariate), F.col("_centre")
    )
    adjusted = subtract_with_tolerance(F.col("value"), predicted)
    return join_lookup(values, coefficients, by).select(
        *values.columns, adjusted.alias("adjusted")
    )


def aggregate_by_bucket(
    units: DataFrame, keys: Sequence[str], num_buckets: int = NUM_BUCKETS
) -> DataFrame:
    """Aggregate units by key and user hash bucket. A user maps to the same bucket for every key."""
    grouped = units.groupBy(*keys, hash_bucket("user_id", num_buckets).alias("bucket"))
    return grouped.agg(
        F.count("*").alias("users"), *totals("likes", "views")
    ).withColumn("bucket_ctr", ctr())


def apply_ctr_transforms(
    units: DataFrame, by: Sequence[str], transforms: Sequence[str]
) -> DataFrame:
    """Return a ``value`` per observation and ``transform`` (``raw``, ``smoothed``, ``linearized`` or ``bucket``)."""
    exprs = {
        "raw": ctr(),
        "smoothed": smoothed_ctr_expr(),
        "linearized": linearized_likes_expr(),
    }
    if not transforms or not set(transforms) <= {*exprs, "bucket"}:
        raise ValueError(f"transforms must be among {[*exprs, 'bucket']}")
    keys = [*by, "arm"]
    per_unit = {name: exprs[name] for name in transforms if name in exprs}
    per_bucket = aggregate_by_bucket(units, keys).selectExpr(
        *keys, "'bucket' AS transform", "bucket_ctr AS value"
    )
    if not per_unit:
        return per_bucket
    values = unpivot_metrics(
        with_pooled_ctrs(units, by).withColumns(per_unit),
        keys,
        list(per_unit),
        "transform",
    )
    return values.unionByName(per_bucket) if "bucket" in transforms else values


def compute_ctr_and_linearized_likes(units: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each unit's ``ctr`` and ``linearized_likes`` in long format, with the ``control_ctr`` used."""
    unit_metrics = with_pooled_ctrs(units, by).withColumn(
        "linearized_likes", linearized_likes_expr()
    )
    return unpivot_metrics(
        unit_metrics, [*by, "arm", "control_ctr"], ["ctr", "linearized_likes"]
    )
