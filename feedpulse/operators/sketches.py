"""Approximate distinct user counts using fixed-size, mergeable HyperLogLog sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedpulse.functions.labels import segment_label
from feedpulse.functions.periods import explode_grains, slot_start

# 2**14 registers: at most 16 KiB per sketch, with a standard error of 0.8%.
SKETCH_PRECISION = 14

SKETCH_SCHEMA = {
    "log_name": "string",
    "event_date": "date",
    "source": "string",
    "sketch": "binary",
}
WHOLE_APP = "app"


def estimate_users_from_sketches() -> Column:
    """Return an aggregate that merges a group's sketches and estimates its distinct users."""
    return F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("users")


def approx_distinct_users(condition: Column | None = None) -> Column:
    """Return an aggregate that estimates a group's distinct users, optionally only in rows matching ``condition``."""
    user_id = (
        F.col("user_id") if condition is None else F.when(condition, F.col("user_id"))
    )
    return F.hll_sketch_estimate(F.hll_sketch_agg(user_id, SKETCH_PRECISION))


def estimate_active_users(
    events: DataFrame, precision: int = SKETCH_PRECISION
) -> DataFrame:
    """Count rows and estimate users per log at ``slot`` and ``day`` grain. Daily estimates merge the slot sketches."""
    grains_sql = """inline(array(
        struct('slot' AS grain, slot AS period),
        struct('day' AS grain, CAST(CAST(slot AS date) AS timestamp_ntz) AS period)))"""
    return (
        events.groupBy(slot_start("ts").alias("slot"), "log_name")
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg("user_id", precision).alias("sketch"),
        )
        .selectExpr("log_name", grains_sql, "row_count", "sketch")
        .groupBy("log_name", "grain", "period")
        .agg(F.sum("row_count").alias("row_count"), estimate_users_from_sketches())
    )


def build_daily_sketches(
    events: DataFrame, precision: int = SKETCH_PRECISION
) -> DataFrame:
    """Build a sketch of user IDs per log, date and traffic source."""
    grouped = events.groupBy(
        "event_date", "log_name", segment_label("source").alias("source")
    )
    return grouped.agg(F.hll_sketch_agg("user_id", precision).alias("sketch"))


def roll_up_sketches(daily_sketches: DataFrame, grains: Sequence[str]) -> DataFrame:
    """Roll up the output of :func:`build_daily_sketches` to coarser grains, for each log and for the whole app."""
    return (
        daily_sketches.withColumn(
            "product", F.explode(F.array("log_name", F.lit(WHOLE_APP)))
        )
        .select("product", "source", explode_grains(*grains), "event_date", "sketch")
        .groupBy("product", "source", "grain", "period_start")
        .agg(
            F.size(F.collect_set("event_date")).cast("long").alias("active_days"),
            estimate_users_from_sketches(),
        )
    )
