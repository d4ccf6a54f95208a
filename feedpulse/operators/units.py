"""Experiment units: per-user likes and views within one experiment group.

A comparison has two arms, identified by the ``arm`` column. Its other grouping keys are passed as ``by``,
so one query plan can analyse any number of comparisons. A user seen in both groups is a unit in both arms.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.functions.measures import ctr, totals
from feedpulse.functions.periods import DateRange
from feedpulse.operators.activity import feed_activity
from feedpulse.operators.joins import join_lookup

CONTROL = "control"
TREATMENT = "treatment"
ARMS = (CONTROL, TREATMENT)

EXPERIMENT_KEYS = ["experiment_id"]
PAIR_KEYS = ["control_group", "treatment_group"]


class Pair(NamedTuple):
    """Two values of ``exp_group`` to compare."""

    control: int
    treatment: int

    @classmethod
    def parse(cls, text: str) -> Pair:
        """Parse a ``control:treatment`` string such as ``1:2``."""
        control, treatment = text.split(":")
        return cls(int(control), int(treatment))

    def __str__(self) -> str:
        return f"{self.control}:{self.treatment}"


def in_arm(arm: str, value: str | Column) -> Column:
    """Return ``value`` for rows in ``arm`` and null otherwise, for conditional aggregation by arm."""
    return F.when(
        F.col("arm") == arm, F.col(value) if isinstance(value, str) else value
    )


def filter_exposures(
    feed: DataFrame, dates: DateRange, groups: Sequence[int] | None = None
) -> DataFrame:
    """Filter feed events to ``dates`` and ``groups``. By default, any non-null group matches."""
    group = F.col("exp_group")
    return feed.filter(
        dates.covers()
        & (group.isNotNull() if groups is None else group.isin(list(groups)))
    )


def build_group_units(
    feed: DataFrame, dates: DateRange, groups: Sequence[int] | None = None
) -> DataFrame:
    """Compute likes, views and CTR per experiment group and user."""
    activity = feed_activity(filter_exposures(feed, dates, groups), "exp_group")
    return activity.select("exp_group", "user_id", "likes", "views", ctr().alias("ctr"))


def assign_pair_arms(df: DataFrame, pairs: Sequence[Pair]) -> DataFrame:
    """Replace ``exp_group`` with the pair keys and ``arm``, repeating each row for every arm its group belongs to."""
    arm_structs = ", ".join(
        f"struct({pair.control:d}, {pair.treatment:d}, '{arm}', {group:d})"
        for pair in dict.fromkeys(map(Pair._make, pairs))
        for arm, group in zip(ARMS, pair)
    )
    candidates = df.selectExpr(
        f"inline(array({arm_structs})) AS (control_group, treatment_group, arm, arm_group)",
        "*",
    )
    return candidates.filter("exp_group = arm_group").drop("exp_group", "arm_group")


def build_pair_units(
    feed: DataFrame, dates: DateRange, pairs: Sequence[Pair]
) -> DataFrame:
    """Build the units for both arms of each pair."""
    return assign_pair_arms(
        build_group_units(
            feed, dates, sorted({group for pair in pairs for group in pair})
        ),
        pairs,
    )


def create_pairs_df(spark: SparkSession, pairs: Sequence[Pair]) -> DataFrame:
    """Create a DataFrame of the distinct pairs, so that results can include pairs with no units."""
    values_sql = ", ".join(
        f"({control:d}, {treatment:d})"
        for control, treatment in dict.fromkeys(map(Pair._make, pairs))
    )
    return spark.sql(f"VALUES {values_sql}").toDF(*PAIR_KEYS)


def get_experiment_arms(experiments: DataFrame) -> DataFrame:
    """Unpivot each experiment into one row per arm, with its ``exp_group`` and dates."""
    stack_expr = f"stack(2, '{CONTROL}', control_group, '{TREATMENT}', treatment_group) AS (arm, exp_group)"
    return experiments.selectExpr("experiment_id", stack_expr, "start_date", "end_date")


def get_experiment_date_range(experiments: DataFrame) -> DateRange | None:
    """Return the range from the earliest start to the latest end date, or ``None`` if there are no experiments."""
    end_date_expr = "greatest(start_date, coalesce(end_date, DATE '9999-12-31'))"
    min_date, max_date = experiments.selectExpr(
        "min(start_date)", f"max({end_date_expr})"
    ).first()
    return DateRange(min_date, max_date) if min_date else None


def filter_to_experiment_dates(feed: DataFrame, experiments: DataFrame) -> DataFrame:
    """Restrict the scan to the date range that the experiments cover."""
    date_range = get_experiment_date_range(experiments)
    return filter_exposures(feed, date_range) if date_range else feed.limit(0)


def is_during_experiment() -> Column:
    """Check whether a row's ``event_date`` lies within its experiment's date range."""
    return F.expr(
        "event_date >= start_date AND (end_date IS NULL OR event_date <= end_date)"
    )


def assign_experiment_arms(df: DataFrame, experiments: DataFrame) -> DataFrame:
    """Join each row to every experiment arm that matches its ``exp_group`` and ``event_date``."""
    candidates = join_lookup(df, get_experiment_arms(experiments), ["exp_group"])
    return candidates.filter(is_during_experiment()).drop(
        "exp_group", "start_date", "end_date"
    )


def aggregate_group_user_days(feed: DataFrame) -> DataFrame:
    """Count views and likes per experiment group, date and user. This grain is sufficient for any experiment."""
    return feed_activity(
        feed.filter("exp_group IS NOT NULL"), "exp_group", "event_date"
    )


def aggregate_experiment_user_days(
    feed: DataFrame, experiments: DataFrame
) -> DataFrame:
    """Count views and likes per experiment, arm, user and date."""
    return assign_experiment_arms(
        aggregate_group_user_days(filter_to_experiment_dates(feed, experiments)),
        experiments,
    )


def roll_up_user_days(user_days: DataFrame) -> DataFrame:
    """Roll up the output of :func:`aggregate_experiment_user_days` to one row per experiment, arm and user."""
    return (
        user_days.groupBy(*EXPERIMENT_KEYS, "arm", "user_id")
        .agg(*totals("likes", "views"))
        .withColumn("ctr", ctr())
    )


def build_experiment_units(feed: DataFrame, experiments: DataFrame) -> DataFrame:
    """Compute likes, views and CTR per experiment, arm and user. The log is scanned once for all experiments."""
    return roll_up_user_days(aggregate_experiment_user_days(feed, experiments))


def arm_ctr_aggs() -> list[Column]:
    """Return the aggregates ``ctr_control`` and ``ctr_treatment``: each arm's total likes divided by total views."""
    return [
        F.try_divide(F.sum(in_arm(arm, "likes")), F.sum(in_arm(arm, "views"))).alias(
            f"ctr_{arm}"
        )
        for arm in ARMS
    ]


def arm_count_aggs() -> list[Column]:
    """Return the aggregates ``n_control`` and ``n_treatment``: each arm's row count."""
    return [F.count_if(F.col("arm") == arm).alias(f"n_{arm}") for arm in ARMS]


def summarise_arms(units: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the size and pooled CTR of both arms, with one row per comparison."""
    return units.groupBy(*by).agg(*arm_count_aggs(), *arm_ctr_aggs())
