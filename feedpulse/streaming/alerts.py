"""Streaming anomaly monitor. Each slot is evaluated once, using the data that had arrived when it closed."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.functions.periods import DAY, SLOT, time_literal
from feedpulse.operators import slots
from feedpulse.operators.activity import merge_counts
from feedpulse.operators.bands import DETECTORS, alert_records, detect_anomalies
from feedpulse.operators.ordering import get_top_n_per_group
from feedpulse.operators.series import unpivot_metrics
from feedpulse.scratch import materialize, new_scratch_path
from feedpulse.sources import files
from feedpulse.sources.logs import stream_events
from feedpulse.sources.outputs import write_table
from feedpulse.sources.schemas import to_ddl
from feedpulse.sources.tables import SnapshotTable
from feedpulse.streaming.batches import for_each_batch, empty_batch
from feedpulse.streaming.tally import Tally, difference

ALERT_SCHEMA = {
    "metric": "string",
    "period": "timestamp_ntz",
    **dict.fromkeys(["value", "low", "up", "deviation_pct"], "double"),
    "message": "string",
}

# A single row: each log's latest arrival slot, the latest slot with events, and the next slot to evaluate.
PROGRESS_SCHEMA = dict.fromkeys(
    ["feed_arrival", "message_arrival", "last_slot", "next_slot"], "timestamp_ntz"
)

_STEP_KEY = ["event_date", "period", "arrival"]


def stream_anomaly_alerts(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    files_per_batch: int | None = None,
    every: timedelta | None = None,
    input_ends: bool | None = None,
) -> DataFrame:
    """Write alerts and their messages to ``<folder>/alerts`` and return the alerts.

    Each log must arrive in ``loaded_at`` order. A slot is evaluated as soon as both logs have advanced
    past its end; late data affects later baselines but never an existing result. If ``input_ends`` is set,
    slots still pending at the end of the input are also evaluated, and re-evaluated if more data arrives.
    It defaults to true only when no ``folder`` is given, so a resumable run leaves those slots open.
    """
    input_ends = folder is None if input_ends is None else input_ends
    folder = folder or new_scratch_path(spark, "alerts")
    events = stream_events(spark, data_dir, files_per_batch)
    events = events.select(
        "event_date", "ts", "loaded_at", "user_id", "action", "log_name"
    )
    monitor = _AnomalyMonitor(empty_batch(events), folder)
    for_each_batch(events, monitor.apply, folder, every)
    if input_ends and not every:
        monitor.finish()
    return (
        spark.read.schema(to_ddl(ALERT_SCHEMA))
        .parquet(monitor.alerts)
        .select("metric", "period", "value", "low", "up")
    )


class _AnomalyMonitor:
    """Maintains arrival aggregates and slot evaluation progress across micro-batches."""

    def __init__(self, template_df: DataFrame, folder: str) -> None:
        arrivals = slots.aggregate_user_arrivals(template_df)
        self.users = Tally(
            arrivals,
            lambda partials: merge_counts(partials, *_STEP_KEY, "user_id"),
            f"{folder}/users",
        )
        self.steps = Tally(
            _compute_growth_steps(arrivals),
            lambda partials: merge_counts(partials, *_STEP_KEY),
            f"{folder}/steps",
        )
        self.progress = SnapshotTable(
            template_df.sparkSession, f"{folder}/progress", PROGRESS_SCHEMA
        )
        self.alerts = f"{folder}/alerts"
        files.make_folder(template_df.sparkSession, self.alerts)

    def apply(self, batch_df: DataFrame, batch: int) -> None:
        """Process a micro-batch and evaluate the slots that both logs have now advanced past."""
        if str(batch) == self.progress.last_batch():
            return
        self.users.add(slots.aggregate_user_arrivals(batch_df), batch)
        old_df, new_df = self.users.revision(batch, ["period", "user_id"])
        self.steps.add(
            difference(
                _compute_growth_steps(new_df), _compute_growth_steps(old_df), *_STEP_KEY
            ),
            batch,
        )
        batch_progress = self.users.added(batch).selectExpr(
            "if(feed_rows > 0, arrival, NULL) AS feed_arrival",
            "if(messages > 0, arrival, NULL) AS message_arrival",
            "period AS last_slot",
        )
        combined_progress = self.progress.read().unionByName(
            batch_progress, allowMissingColumns=True
        )
        progress = materialize(
            combined_progress.agg(
                *(F.max(name).alias(name) for name in PROGRESS_SCHEMA)
            )
        )
        feed_arrival, message_arrival, _, next_slot = progress.first()
        if feed_arrival and message_arrival:
            progress = self._judge(
                progress, next_slot, min(feed_arrival, message_arrival)
            )
        self.progress.commit(progress, str(batch))

    def finish(self) -> None:
        """Evaluate the slots still open. Progress is not committed, so a later run can overwrite these results."""
        progress = self.progress.read()
        if pending := progress.filter(
            "last_slot >= coalesce(next_slot, last_slot)"
        ).first():
            self._judge(progress, pending.next_slot, pending.last_slot + SLOT)

    def _judge(
        self, progress: DataFrame, start: datetime | None, end: datetime
    ) -> DataFrame:
        """Write the alerts for slots in ``[start, end)`` and return the updated progress."""
        if start and start >= end:
            return progress
        first_date = start.date() - DAY if start else date.min
        steps = self.steps.merged(
            {day for day in self.steps.dates() if first_date <= day <= end.date()}
        )
        # Partition by the first slot evaluated, so that a retry from that slot overwrites the previous attempt.
        partition_value = f"{start:%Y%m%dT%H%M}" if start else "start"
        write_table(
            _detect_alerts(steps, start, end), f"{self.alerts}/since={partition_value}"
        )
        return progress.withColumn("next_slot", time_literal(end))


def _compute_growth_steps(arrivals: DataFrame) -> DataFrame:
    return slots.compute_count_increments(arrivals).withColumn(
        "event_date", F.to_date("period")
    )


def _detect_alerts(
    steps: DataFrame, start: datetime | None, end: datetime
) -> DataFrame:
    """Return alerts for slots in ``[start, end)``, evaluating each as the last point of the series as of its close."""
    snapshots = slots.filter_slots_in_both_logs(
        slots.compute_slot_close_snapshots(steps, start, end)
    )
    recent_slots = get_top_n_per_group(
        snapshots,
        ["judged"],
        [F.desc("period")],
        1 + max(detector.reach for detector in DETECTORS),
    )
    series = unpivot_metrics(
        slots.with_slot_ctr(recent_slots.drop("place")),
        ["judged", "period"],
        slots.METRICS,
    )
    return alert_records(
        detect_anomalies(series, ["judged", "metric"]).filter("period = judged")
    )
