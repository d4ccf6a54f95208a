"""Monitor six feed and messenger metrics in 15-minute slots.

To reduce noise, an alert fires only when a metric falls outside both the sigma band and the IQR band.
Jobs that write results take an ``output`` directory, which defaults to a new shared scratch subdirectory.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.concurrency import run_concurrently
from feedpulse.functions.periods import DAY, time_literal
from feedpulse.operators import slots
from feedpulse.operators.attribution import top_contributing_segments
from feedpulse.operators.bands import (
    IQR,
    SIGMA,
    IqrDetector,
    SigmaDetector,
    alert_records,
    detect_anomalies,
    with_bands,
)
from feedpulse.operators.joins import fill_missing_keys, cross_join_values
from feedpulse.operators.series import unpivot_metrics
from feedpulse.plans.defaults import RUN_TIME
from feedpulse.scratch import materialize, new_scratch_path
from feedpulse.sources.logs import read_events, read_feed
from feedpulse.sources.outputs import write_table
from feedpulse.sources.schemas import ATTRIBUTES

METRIC_KEYS = ["metric"]


def build_metric_series(events: DataFrame, approximate: bool = False) -> DataFrame:
    """Build the monitored time series: one row per metric for each slot that has events in both logs."""
    return unpivot_metrics(
        slots.compute_slot_metrics(events, approximate), ["period"], slots.METRICS
    )


def evaluate_slots(events: DataFrame) -> DataFrame:
    """Check every slot for anomalies, using the same 24-hour lookback limit as the monitor."""
    return detect_anomalies(build_metric_series(events), METRIC_KEYS, lookback=DAY)


def slot_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the six metrics for each 15-minute slot that has events in both logs."""
    return slots.compute_slot_metrics(read_events(spark, data_dir))


def anomaly_alert_run(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    output: str | None = None,
    approximate: bool = False,
) -> DataFrame:
    """Evaluate the latest closed slot as of ``run_time`` against the preceding 24 hours and return the results.

    Alerts are written to ``alerts`` and the alerting metrics' series to ``charts``. Both are partitioned
    by the evaluated slot, so retries and later runs on the same slot do not create duplicates. With
    ``approximate``, the two distinct user counts are estimated with about 1% error.
    """
    output = output or new_scratch_path(spark, "monitor")
    recent_events = slots.filter_lookback_window(read_events(spark, data_dir), run_time)
    evaluated = materialize(
        detect_anomalies(build_metric_series(recent_events, approximate), METRIC_KEYS)
    )
    last_slot, last_alert_slot = evaluated.selectExpr(
        "max(period)", "max(if(is_alert, period, NULL))"
    ).first()
    latest_results = (
        evaluated.filter(F.col("period") == time_literal(last_slot))
        if last_slot
        else evaluated
    )
    if last_slot and last_alert_slot == last_slot:
        alerts = alert_records(latest_results)
        partition_dir = f"slot={last_slot:%Y%m%dT%H%M}"
        charts = _compute_chart_bands(
            evaluated.select("metric", "period", "value").join(
                alerts, METRIC_KEYS, "left_semi"
            )
        )
        run_concurrently(
            spark,
            lambda: write_table(alerts, f"{output}/alerts/{partition_dir}"),
            lambda: write_table(charts, f"{output}/charts/{partition_dir}"),
        )
    band_columns = ["sigma_low", "sigma_up", "iqr_low", "iqr_up"]
    return latest_results.select(
        "metric", "period", "value", *band_columns, "deviation_pct", "is_alert"
    )


def alert_chart_bands(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the alert chart data: 24 hours of each metric with its centred IQR band."""
    return _compute_chart_bands(
        build_metric_series(
            slots.filter_lookback_window(read_events(spark, data_dir), run_time)
        )
    )


def sigma_band(
    spark: SparkSession,
    data_dir: str,
    length: int = SIGMA.length,
    width: float = SIGMA.width,
) -> DataFrame:
    """Flag anomalous slots using the rolling mean and standard deviation of the preceding slots."""
    detector = SigmaDetector(length=length, width=width)
    return with_bands(
        build_metric_series(read_events(spark, data_dir)), METRIC_KEYS, [detector]
    ).select(
        "metric",
        "period",
        "value",
        F.col("sigma_mean").alias("rolling_mean"),
        F.col("sigma_std").alias("rolling_std"),
        *detector.band(),
        detector.fires().alias("is_anomaly"),
    )


def iqr_band(
    spark: SparkSession,
    data_dir: str,
    length: int = IQR.length,
    width: float = IQR.width,
) -> DataFrame:
    """Flag anomalous slots using the rolling quartiles of the preceding slots."""
    detector = IqrDetector(length=length, width=width)
    return with_bands(
        build_metric_series(read_events(spark, data_dir)), METRIC_KEYS, [detector]
    ).select(
        "metric",
        "period",
        "value",
        F.col("iqr_q25").alias("q25"),
        F.col("iqr_q75").alias("q75"),
        *detector.band(),
        detector.fires().alias("is_anomaly"),
    )


def alert_backtest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """List every alert that the monitor would have raised on the complete logs, and write them to ``backtest``."""
    alerts = materialize(alert_records(evaluate_slots(read_events(spark, data_dir))))
    write_table(alerts, f"{output or new_scratch_path(spark, 'monitor')}/backtest")
    return alerts.drop("message")


def alert_attribution(
    spark: SparkSession, data_dir: str, attributes: Sequence[str] = ATTRIBUTES
) -> DataFrame:
    """Find the top contributing segment of each attribute for every alert on views, likes or messages."""
    events = read_events(spark, data_dir)
    return top_contributing_segments(events, evaluate_slots(events), attributes)


def gap_filled_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List alerts after zero-filling empty slots, so that a total outage triggers an alert."""
    series = unpivot_metrics(
        slots.compute_gap_filled_slots(read_events(spark, data_dir)),
        ["period"],
        slots.METRICS,
    )
    direction = F.when(IQR.below(), "down").otherwise("up").alias("direction")
    return (
        detect_anomalies(series, METRIC_KEYS)
        .filter("is_alert")
        .select("metric", "period", "value", *IQR.band(), direction)
    )


def segment_alerts(
    spark: SparkSession, data_dir: str, attributes: Sequence[str] = ("country", "os")
) -> DataFrame:
    """Monitor feed metrics per combination of ``attributes`` to detect anomalies that the totals would mask."""
    segments = slots.compute_segment_slot_metrics(
        read_feed(spark, data_dir), attributes
    )
    evaluated = detect_anomalies(
        unpivot_metrics(segments, [*attributes, "period"], slots.FEED_METRICS),
        [*attributes, "metric"],
    )
    return evaluated.filter("is_alert").select(
        *attributes, "metric", "period", "value", *IQR.band()
    )


def alert_threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    widths: Sequence[float] = (1.5, 2.0, 3.0, 4.0, 5.0),
) -> DataFrame:
    """Count how often each detector, and both together, would fire at each band width."""
    keys = ["metric", "width"]
    widths = sorted(set(map(float, widths)))
    sigma = SigmaDetector(width=F.col("width"))
    iqr = IqrDetector(width=F.col("width"))
    series = cross_join_values(
        build_metric_series(read_events(spark, data_dir)), "width", widths
    )
    counts = (
        detect_anomalies(series, keys, [sigma, iqr])
        .filter("value IS NOT NULL AND sigma_low IS NOT NULL AND iqr_low IS NOT NULL")
        .groupBy(*keys)
        .agg(
            F.count("*").alias("judged"),
            F.count_if(sigma.fires()).alias("sigma_flags"),
            F.count_if(iqr.fires()).alias("iqr_flags"),
            F.count_if("is_alert").alias("alerts"),
        )
    )
    param_grid = cross_join_values(
        cross_join_values(spark.range(1, numPartitions=1), "metric", slots.METRICS),
        "width",
        widths,
    )
    return fill_missing_keys(
        counts,
        param_grid.select(*keys),
        ["judged", "sigma_flags", "iqr_flags", "alerts"],
    )


def slot_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the intervals in which the feed, the messenger or both logged no events."""
    return slots.detect_outages(read_events(spark, data_dir))


def slot_late_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how late-arriving events changed each slot after the monitor first evaluated it."""
    return slots.compute_late_revisions(read_events(spark, data_dir))


def _compute_chart_bands(series: DataFrame) -> DataFrame:
    return with_bands(series, METRIC_KEYS, [IQR], centered=True).select(
        "metric", "period", "value", *IQR.band()
    )
