"""Experiment contamination checks: users who switched groups and messages sent across arms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.functions.periods import slot_start
from feedpulse.operators.joins import join_lookup
from feedpulse.operators.units import (
    CONTROL,
    EXPERIMENT_KEYS,
    TREATMENT,
    get_experiment_date_range,
    is_during_experiment,
)
from feedpulse.scratch import materialize


def group_switches(feed: DataFrame) -> DataFrame:
    """Return the group count, first and last group, switch count and first switch time for users in multiple groups.

    Rows are ordered by ``ts``, then group. Only these users' rows are sorted, first within each 15-minute
    slot and then across slots. This avoids skew from sorting all of a high-volume user's rows in one task.
    """
    assignments = feed.filter("exp_group IS NOT NULL").select(
        "user_id", "ts", "exp_group"
    )
    group_counts = assignments.groupBy("user_id").agg(
        F.count_distinct("exp_group").alias("group_count")
    )
    multi_group_users = group_counts.filter("group_count > 1")
    runs = (
        join_lookup(assignments, multi_group_users, ["user_id"])
        .distinct()
        .select("*", slot_start("ts").alias("slot"))
        .selectExpr(
            "user_id",
            "group_count",
            "slot",
            "struct(ts, exp_group) AS head",
            "struct(ts, exp_group) AS tail",
            "0L AS switches",
            "CAST(NULL AS timestamp_ntz) AS first_switch_ts",
        )
    )
    user_keys = ["user_id", "group_count"]
    return _merge_consecutive_runs(
        _merge_consecutive_runs(runs, [*user_keys, "slot"]), user_keys
    ).selectExpr(
        *user_keys,
        "head.exp_group AS first_group",
        "tail.exp_group AS last_group",
        "switches",
        "first_switch_ts",
    )


def contacts_across_arms(
    units: DataFrame, messages: DataFrame, experiments: DataFrame
) -> DataFrame:
    """Count ``units`` per experiment and arm, and those ``contacted`` from the other arm during the experiment."""
    units = materialize(units.select(*EXPERIMENT_KEYS, "arm", "user_id"))
    senders = join_lookup(
        units,
        experiments.select(*EXPERIMENT_KEYS, "start_date", "end_date"),
        EXPERIMENT_KEYS,
    )
    date_range = get_experiment_date_range(experiments)
    messages_to_others = messages.filter(
        date_range.covers() if date_range else F.lit(False)
    ).filter("user_id != receiver_id")
    daily_contacts = materialize(
        messages_to_others.select("event_date", "user_id", "receiver_id").distinct()
    )
    other_arm = F.when(F.col("arm") == CONTROL, TREATMENT).otherwise(CONTROL)
    recipients = (
        join_lookup(daily_contacts, senders, ["user_id"])
        .filter(is_during_experiment())
        .select(
            *EXPERIMENT_KEYS,
            other_arm.alias("arm"),
            F.col("receiver_id").alias("user_id"),
        )
        .distinct()
    )
    return (
        units.join(
            recipients.withColumn("is_reached", F.lit(True)), units.columns, "left"
        )
        .groupBy(*EXPERIMENT_KEYS, "arm")
        .agg(F.count("*").alias("units"), F.count("is_reached").alias("contacted"))
        .withColumn("contacted_share", F.col("contacted") / F.col("units"))
    )


def _merge_consecutive_runs(runs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge each key's consecutive runs of rows into one, adding the group switches at run boundaries."""
    previous_group = F.lag("tail.exp_group").over(
        Window.partitionBy(*keys).orderBy("head.ts", "head.exp_group")
    )
    switched = F.col("switched")
    return (
        runs.withColumn("switched", F.col("head.exp_group") != previous_group)
        .groupBy(*keys)
        .agg(
            F.min("head").alias("head"),
            F.max("tail").alias("tail"),
            (F.sum("switches") + F.count_if(switched)).alias("switches"),
            F.min(
                F.when(switched, F.col("head.ts")).otherwise(F.col("first_switch_ts"))
            ).alias("first_switch_ts"),
        )
    )
