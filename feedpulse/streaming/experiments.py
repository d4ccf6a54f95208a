"""Streaming job that maintains experiment results."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.functions.measures import totals
from feedpulse.functions.periods import date_literal
from feedpulse.operators import units
from feedpulse.operators.activity import merge_counts
from feedpulse.operators.significance import (
    ARM_SIZE_COLUMNS,
    ROUNDING_TOLERANCE,
    with_welch_test,
)
from feedpulse.operators.units import ARMS, EXPERIMENT_KEYS, in_arm
from feedpulse.scratch import materialize, new_scratch_path
from feedpulse.sources.logs import FEED, read_experiments, stream_log
from feedpulse.sources.tables import SnapshotTable
from feedpulse.streaming.batches import for_each_batch, empty_batch
from feedpulse.streaming.tally import Tally, difference

RESULT_SCHEMA = {
    "experiment_id": "bigint",
    **dict.fromkeys(ARM_SIZE_COLUMNS, "bigint"),
    **dict.fromkeys(["ctr_control", "ctr_treatment", "t", "p"], "double"),
}

_ARM_KEY = [*EXPERIMENT_KEYS, "arm"]

# Sum as decimals to avoid floating-point drift when a user's previous CTR is subtracted.
_DECIMAL_SCALE = 18
_DECIMAL_TYPE = f"decimal(38, {_DECIMAL_SCALE})"
_ARM_SUMS_SCHEMA = {
    **dict.fromkeys(["likes", "views", "n"], "bigint"),
    **dict.fromkeys(["ctrs", "squares"], _DECIMAL_TYPE),
}


def stream_experiment_monitor(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    files_per_batch: int | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Incrementally update and return each experiment's arm sizes, pooled CTRs and Welch's t-test on per-user CTR.

    Each micro-batch applies its users' deltas to the per-arm sums. The registry is reloaded on every batch and
    at the end of a run, and new or modified experiments are backfilled from all rows processed so far.
    """
    folder = folder or new_scratch_path(spark, "experiments")
    feed = stream_log(spark, data_dir, FEED, files_per_batch).select(
        "event_date", "exp_group", "user_id", "action"
    )
    monitor = _ExperimentMonitor(empty_batch(feed), data_dir, folder)
    for_each_batch(feed, monitor.apply, folder, every)
    monitor.follow_registry()
    return monitor.results.read()


class _ExperimentMonitor:
    """Maintains user-day counts, per-arm sums tagged with their experiment definition, and the results table."""

    def __init__(self, template_df: DataFrame, data_dir: str, folder: str) -> None:
        self.spark = template_df.sparkSession
        self.data_dir = data_dir
        keys = ["exp_group", "event_date", "user_id"]
        self.days = Tally(
            units.aggregate_group_user_days(template_df),
            lambda df: merge_counts(df, *keys),
            f"{folder}/days",
        )
        sums_schema = {
            "experiment_id": "bigint",
            "definition": "string",
            "arm": "string",
            **_ARM_SUMS_SCHEMA,
        }
        self.sums = SnapshotTable(self.spark, f"{folder}/sums", sums_schema)
        self.results = SnapshotTable(self.spark, f"{folder}/table", RESULT_SCHEMA)
        self.is_published = False

    def apply(self, batch_df: DataFrame, batch: int) -> None:
        if str(batch) != self.sums.last_batch():
            self.days.add(units.aggregate_group_user_days(batch_df), batch)
            self._update(batch)
        self._publish()

    def follow_registry(self) -> None:
        """Sync the results with experiments that were added, modified or removed while no new rows arrived."""
        registry_definitions, stored_definitions = (
            df.select(*EXPERIMENT_KEYS, "definition")
            for df in (self._registry(), self.sums.read())
        )
        if not (
            self.is_published
            and registry_definitions.subtract(stored_definitions)
            .union(stored_definitions.subtract(registry_definitions))
            .isEmpty()
        ):
            self._update(None)
            self._publish()

    def _update(self, batch: int | None) -> None:
        registry = self._registry()
        stored_sums = self.sums.read()
        stored_definitions = stored_sums.select(
            *EXPERIMENT_KEYS, "definition", F.lit(True).alias("is_known")
        ).distinct()
        registry = materialize(
            registry.join(stored_definitions, [*EXPERIMENT_KEYS, "definition"], "left")
        )
        unchanged_experiments = registry.filter("is_known")
        backfill_experiments = registry.filter("is_known IS NULL")
        partial_sums = stored_sums.join(
            unchanged_experiments, EXPERIMENT_KEYS, "left_semi"
        ).select(*_ARM_KEY, *_ARM_SUMS_SCHEMA)
        if backfill_dates := self._dates_within(backfill_experiments):
            partial_sums = partial_sums.union(
                _aggregate_by_arm(
                    units.roll_up_user_days(
                        units.assign_experiment_arms(
                            self.days.parts(backfill_dates), backfill_experiments
                        )
                    )
                )
            )
        if (
            batch is not None
            and self.sums.last_batch()
            and (batch_dates := self.days.dates_of(batch))
        ):
            end_date = F.coalesce("end_date", date_literal(date.max))
            overlaps_batch = (F.col("start_date") <= date_literal(max(batch_dates))) & (
                end_date >= date_literal(min(batch_dates))
            )
            partial_sums = partial_sums.union(
                self._changes(batch, unchanged_experiments.filter(overlaps_batch))
            )
        updated_sums = registry.join(
            merge_counts(partial_sums.filter("arm IS NOT NULL"), *_ARM_KEY),
            EXPERIMENT_KEYS,
            "left",
        )
        self.sums.commit(updated_sums, "registry" if batch is None else str(batch))

    def _changes(self, batch: int, experiments: DataFrame) -> DataFrame:
        batch_counts = self.days.added(batch)
        previous_counts = self.days.earlier(
            batch,
            batch_counts.select("exp_group", "user_id"),
            self._dates_within(experiments),
        )
        user_days = (
            previous_counts.selectExpr("*", "likes AS old_likes", "views AS old_views")
            .unionByName(batch_counts, True)
            .fillna(0)
        )
        new_totals = materialize(
            merge_counts(
                units.assign_experiment_arms(user_days, experiments).drop("event_date"),
                *_ARM_KEY,
                "user_id",
            )
        )
        old_totals = new_totals.selectExpr(
            *_ARM_KEY, "old_likes AS likes", "old_views AS views"
        )
        return difference(
            _aggregate_by_arm(new_totals), _aggregate_by_arm(old_totals), *_ARM_KEY
        )

    def _publish(self) -> None:
        sum_squared_deviations = "double(squares) - pow(ctrs, 2) / nullif(n, 0)"
        tolerance = f"{ROUNDING_TOLERANCE} * double(squares) + 4e-{_DECIMAL_SCALE} * n"
        moments = {
            "n": "n",
            "mean": "double(ctrs) / nullif(n, 0)",
            "var": f"try_divide(if({sum_squared_deviations} <= {tolerance}, 0, {sum_squared_deviations}), n - 1)",
        }
        moment_aggs = (
            F.max(in_arm(arm, F.expr(moments[name]))).alias(f"{name}_{arm}")
            for arm in ARMS
            for name in moments
        )
        test_results = with_welch_test(
            self.sums.read()
            .groupBy(*EXPERIMENT_KEYS)
            .agg(*moment_aggs, *units.arm_ctr_aggs())
        )
        self.results.commit(test_results.fillna(0, list(ARM_SIZE_COLUMNS)), "results")
        self.is_published = True

    def _registry(self) -> DataFrame:
        definition = F.to_json(F.struct("start_date", "end_date", *units.PAIR_KEYS))
        return read_experiments(self.spark, self.data_dir).withColumn(
            "definition", definition
        )

    def _dates_within(self, experiments: DataFrame) -> set[date]:
        date_range = units.get_experiment_date_range(experiments)
        return {day for day in self.days.dates() if date_range and day in date_range}


def _aggregate_by_arm(user_totals: DataFrame) -> DataFrame:
    ctr = F.try_divide("likes", "views")
    power_sums = (
        F.sum(F.coalesce(value, F.lit(0)).cast(_DECIMAL_TYPE))
        for value in (ctr, ctr * ctr)
    )
    return (
        user_totals.groupBy(*_ARM_KEY)
        .agg(*totals("likes", "views"), F.count(ctr), *power_sums)
        .toDF(*_ARM_KEY, *_ARM_SUMS_SCHEMA)
    )
