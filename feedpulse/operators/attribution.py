"""Attribute alerts to the segments that contributed most to them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.functions.measures import action_counts
from feedpulse.operators import slots
from feedpulse.operators.activity import is_message_event
from feedpulse.operators.joins import Lookup
from feedpulse.operators.ordering import get_top_n_per_group
from feedpulse.operators.segments import SEGMENT_KEYS, aggregate_by_segment
from feedpulse.operators.series import unpivot_metrics

# Only these metrics are additive across segments, so only their changes can be attributed.
ADDITIVE_METRICS = ("views", "likes", "messages")


def top_contributing_segments(
    events: DataFrame, anomaly_results: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """Return, per alert and attribute, the segment that changed most in the direction of the overall change.

    ``change`` is the segment's change from the previous slot and ``share`` is its fraction of the total change.
    """
    metric_window = Window.partitionBy("metric").orderBy("period")
    with_deltas = anomaly_results.withColumns(
        {
            "earlier": F.lag("period").over(metric_window),
            "total": F.col("value") - F.lag("value").over(metric_window),
        }
    )
    alerts = with_deltas.filter(
        F.col("is_alert")
        & F.col("metric").isin(*ADDITIVE_METRICS)
        & (F.col("total") != 0)
    )
    period_lookup = Lookup(
        alerts.selectExpr(
            "metric",
            "period AS alerted",
            "total",
            "stack(2, period, 1, earlier, -1) AS (period, sign)",
        )
    )
    alert_events = period_lookup.join(
        events.select("*", slots.period()), ["period"], "left_semi"
    )
    count_aggs = [*action_counts(), F.count_if(is_message_event()).alias("messages")]
    counts = unpivot_metrics(
        aggregate_by_segment(alert_events, ["period"], attributes, count_aggs),
        ["period", *SEGMENT_KEYS],
        ADDITIVE_METRICS,
    )
    changes = (
        period_lookup.join(counts, ["metric", "period"])
        .groupBy("metric", F.col("alerted").alias("period"), *SEGMENT_KEYS, "total")
        .agg(F.sum(F.col("sign") * F.col("value")).cast("long").alias("change"))
        .withColumn("share", F.col("change") / F.col("total"))
    )
    top_segments = get_top_n_per_group(
        changes,
        ["metric", "period", "dimension"],
        [F.desc("share"), "dimension_value"],
        1,
    )
    return top_segments.drop("total", "place")
