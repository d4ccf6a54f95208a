"""Metric time series in long format: one row per ``metric`` and period, with a double ``value``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.functions.periods import DateRange, date_literal
from feedpulse.operators.joins import fill_missing_keys


def unpivot_metrics(
    df: DataFrame, keys: Sequence[str], metrics: Sequence[str], name_col: str = "metric"
) -> DataFrame:
    """Unpivot metric columns into one row per metric."""
    as_doubles = df.selectExpr(
        *keys, *(f"CAST(`{metric}` AS double) AS `{metric}`" for metric in metrics)
    )
    return as_doubles.unpivot(list(keys), list(metrics), name_col, "value")


def fill_missing_dates(
    daily: DataFrame, dates: DateRange, count_cols: Sequence[str]
) -> DataFrame:
    """Return exactly one row per day in the range. Missing days get 0 for ``count_cols`` and null for rates."""
    days = F.sequence(date_literal(dates.first), date_literal(dates.last))
    date_spine = daily.sparkSession.range(1, numPartitions=1).select(
        F.explode(days).alias("event_date")
    )
    return fill_missing_keys(daily, date_spine, count_cols)


def compute_day_over_day(series: DataFrame, rates: Sequence[str] = ()) -> DataFrame:
    """Compare each value with that of the previous calendar day.

    A missing day is treated as 0, or as null for metrics in ``rates``. Rate changes are reported in
    points (``abs_diff``), so their ``pct_diff`` is null. Unchanged values have direction ``up``.
    """
    window = Window.partitionBy("metric").orderBy("event_date")
    is_count = ~F.col("metric").isin(list(rates))
    has_prev_day = F.lag("event_date").over(window) == F.date_sub("event_date", 1)
    value = F.col("value")
    previous = F.col("previous")
    abs_diff = F.abs(value - previous)
    return series.withColumn(
        "previous",
        F.when(has_prev_day, F.lag("value").over(window)).when(is_count, 0.0),
    ).withColumns(
        {
            "abs_diff": abs_diff,
            "pct_diff": F.when(is_count, F.try_divide(100 * abs_diff, previous)),
            "direction": F.when(value >= previous, "up").when(value < previous, "down"),
        }
    )
