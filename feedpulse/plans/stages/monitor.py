"""Stages of the monitoring job that runs every 15 minutes."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedpulse.functions.periods import day_label, time_label
from feedpulse.operators import slots
from feedpulse.operators.activity import is_feed_event, is_message_event
from feedpulse.operators.bands import (
    IQR,
    SIGMA,
    alert_records,
    detect_anomalies,
    with_bands,
)
from feedpulse.plans.defaults import RUN_TIME
from feedpulse.plans.monitoring import (
    METRIC_KEYS,
    build_metric_series,
    evaluate_slots,
    slot_metrics,
)
from feedpulse.sources.logs import read_events, read_feed

SERIES_COLUMNS = ["metric", "period", "value"]


def monitored_feed(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the feed events in the 24-hour lookback window of closed slots at ``run_time``."""
    return slots.filter_lookback_window(read_feed(spark, data_dir), run_time)


def slot_extents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and the first and last event timestamps per slot."""
    by_slot = read_events(spark, data_dir).groupBy(slots.period())
    return by_slot.agg(
        F.count("*").alias("row_count"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def slot_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels used in charts and alerts for each non-empty slot."""
    labels = [
        day_label("period").alias("day_label"),
        time_label("period").alias("time_label"),
    ]
    return slot_extents(spark, data_dir).select("period", *labels)


def feed_slot_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four feed metrics per slot, including slots with no message events."""
    counts = slots.aggregate_nonempty_slots(
        read_events(spark, data_dir).filter(is_feed_event())
    )
    return slots.with_slot_ctr(counts).select("period", *slots.FEED_METRICS, "ctr")


def message_slot_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the two messenger metrics per slot, including slots with no feed events."""
    counts = slots.aggregate_nonempty_slots(
        read_events(spark, data_dir).filter(is_message_event())
    )
    return counts.select("period", "users_messages", "messages")


def monitored_day(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Compute metrics for slots with events in both logs, within the 24-hour lookback window at ``run_time``."""
    return slots.compute_slot_metrics(
        slots.filter_lookback_window(read_events(spark, data_dir), run_time)
    )


def slot_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metrics of all monitored slots in chronological order for plotting."""
    return slot_metrics(spark, data_dir).orderBy("period")


def rolling_mean_std(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling mean and standard deviation over preceding slots, used for the sigma band."""
    bands = with_bands(_load_metric_series(spark, data_dir), METRIC_KEYS, [SIGMA])
    return bands.selectExpr(
        *SERIES_COLUMNS, "sigma_mean AS rolling_mean", "sigma_std AS rolling_std"
    )


def rolling_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling quartiles and interquartile range over preceding slots, used for the IQR band."""
    bands = with_bands(_load_metric_series(spark, data_dir), METRIC_KEYS, [IQR])
    return bands.selectExpr(
        *SERIES_COLUMNS, "iqr_q25 AS q25", "iqr_q75 AS q75", "iqr_q75 - iqr_q25 AS iqr"
    )


def metric_trend(
    spark: SparkSession, data_dir: str, length: int = IQR.length
) -> DataFrame:
    """Smooth each metric with the centred moving average that charts apply to the bands."""
    window = (
        Window.partitionBy(*METRIC_KEYS)
        .orderBy("period")
        .rowsBetween(-(length // 2), (length - 1) // 2)
    )
    return _load_metric_series(spark, data_dir).select(
        *SERIES_COLUMNS, F.avg("value").over(window).alias("trend")
    )


def previous_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the previous monitored slot's period and value to each row, regardless of any time gap."""
    window = Window.partitionBy(*METRIC_KEYS).orderBy("period")
    lag_columns = (
        F.lag(name).over(window).alias(f"previous_{name}")
        for name in ("period", "value")
    )
    return _load_metric_series(spark, data_dir).select(*SERIES_COLUMNS, *lag_columns)


def relative_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each value's absolute percentage change from the previous slot."""
    return detect_anomalies(_load_metric_series(spark, data_dir), METRIC_KEYS).select(
        *SERIES_COLUMNS, "deviation_pct"
    )


def detector_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each detector's anomaly flag and the combined alert flag per metric and slot."""
    detector_flags = [
        SIGMA.fires().alias("sigma_fires"),
        IQR.fires().alias("iqr_fires"),
    ]
    return evaluate_slots(read_events(spark, data_dir)).select(
        *SERIES_COLUMNS, *detector_flags, "is_alert"
    )


def alert_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every alert in the full history with its notification text."""
    return alert_records(evaluate_slots(read_events(spark, data_dir)))


def _load_metric_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_metric_series(read_events(spark, data_dir))
