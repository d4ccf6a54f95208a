"""Anomaly detection using rolling bands.

A series has one ``value`` per ``period`` and is identified by ``group_cols``. Each series is processed in a
single task; it has at most one row per slot (about 35,000 a year), regardless of log volume.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from feedpulse.functions.labels import format_decimal_label, format_number_label
from feedpulse.functions.periods import time_label

# Small counts can fall exactly on a bound; the tolerance stops floating-point error from triggering alerts.
BAND_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Detector(ABC):
    """Base detector that bounds a value using the previous ``length`` values. Columns are prefixed with ``name``."""

    name: str
    length: int
    width: float | Column = 3.0

    @property
    def reach(self) -> int:
        """Number of preceding values that a detection result depends on."""
        return self.length + self.length // 2

    @abstractmethod
    def statistics(self, trailing_window: WindowSpec) -> dict[str, Column]:
        """Return the rolling statistics needed to compute the band."""

    @abstractmethod
    def bounds(self) -> dict[str, Column]:
        """Return the unsmoothed ``low`` and ``up`` bounds, derived from the statistics columns."""

    def fires(self) -> Column:
        """Return whether the value is outside the band. False if the value or band is null."""
        return self.below() | self.above()

    def below(self) -> Column:
        return (F.col(f"{self.name}_low") - F.col("value") > BAND_TOLERANCE).eqNullSafe(
            True
        )

    def above(self) -> Column:
        return (F.col("value") - F.col(f"{self.name}_up") > BAND_TOLERANCE).eqNullSafe(
            True
        )

    def band(self) -> list[Column]:
        """Return the smoothed bounds aliased as ``low`` and ``up``."""
        return [F.col(f"{self.name}_{side}").alias(side) for side in ("low", "up")]


@dataclass(frozen=True)
class SigmaDetector(Detector):
    """Detector with bounds at the mean plus or minus ``width`` sample standard deviations."""

    name: str = "sigma"
    length: int = 5

    def statistics(self, trailing_window: WindowSpec) -> dict[str, Column]:
        return {
            "mean": F.avg("value").over(trailing_window),
            "std": F.stddev_samp("value").over(trailing_window),
        }

    def bounds(self) -> dict[str, Column]:
        mean = F.col(f"{self.name}_mean")
        margin = F.col(f"{self.name}_std") * self.width
        return {"low": mean - margin, "up": mean + margin}


@dataclass(frozen=True)
class IqrDetector(Detector):
    """Detector with bounds ``width`` interquartile ranges below the first quartile and above the third."""

    name: str = "iqr"
    length: int = 7

    def statistics(self, trailing_window: WindowSpec) -> dict[str, Column]:
        sorted_values = F.sort_array(F.collect_list("value").over(trailing_window))
        return {
            "q25": self._quantile(sorted_values, 0.25),
            "q75": self._quantile(sorted_values, 0.75),
        }

    def bounds(self) -> dict[str, Column]:
        q25 = F.col(f"{self.name}_q25")
        q75 = F.col(f"{self.name}_q75")
        margin = (q75 - q25) * self.width
        return {"low": q25 - margin, "up": q75 + margin}

    def _quantile(self, sorted_values: Column, probability: float) -> Column:
        index, fraction = divmod((self.length - 1) * probability, 1)
        lower = F.get(sorted_values, int(index))
        return (
            lower * (1 - fraction) + F.get(sorted_values, int(index) + 1) * fraction
            if fraction
            else lower
        )


SIGMA = SigmaDetector()
IQR = IqrDetector()
DETECTORS = (SIGMA, IQR)


def with_bands(
    series: DataFrame,
    group_cols: Sequence[str],
    detectors: Sequence[Detector] = DETECTORS,
    lookback: timedelta | None = None,
    centered: bool = False,
) -> DataFrame:
    """Add each detector's statistics and its band, ``<name>_low`` to ``<name>_up``.

    A row's raw band is null unless all its input values are present. The final band averages the raw bands
    of the current row and the ``length // 2`` preceding rows, so later rows never change it. ``centered``
    extends the window to following rows, for charting. With a ``lookback``, a raw band is included only
    if all its input values are less than ``lookback`` older than the current row.
    """
    series_window = Window.partitionBy(*group_cols).orderBy("period")
    statistics, bands = {}, {}
    for detector in detectors:
        trailing_window = series_window.rowsBetween(-detector.length, -1)
        is_window_full = F.count("value").over(trailing_window) == detector.length
        for name, statistic in detector.statistics(trailing_window).items():
            statistics[f"{detector.name}_{name}"] = F.when(is_window_full, statistic)
        for side, bound in detector.bounds().items():
            bands[f"{detector.name}_{side}"] = _smooth_bound(
                bound, series_window, detector.length, lookback, centered
            )
    return series.withColumns(statistics).withColumns(bands)


def detect_anomalies(
    series: DataFrame,
    group_cols: Sequence[str],
    detectors: Sequence[Detector] = DETECTORS,
    lookback: timedelta | None = None,
) -> DataFrame:
    """Add the bands, ``is_alert`` (all detectors fire) and ``deviation_pct`` (absolute % change from the prior row)."""
    previous_value = F.lag("value").over(
        Window.partitionBy(*group_cols).orderBy("period")
    )
    is_alert = F.array_min(F.array(*(detector.fires() for detector in detectors)))
    with_deviation = series.withColumn(
        "deviation_pct",
        100 * F.abs(F.try_divide(F.col("value") - previous_value, previous_value)),
    )
    return with_bands(with_deviation, group_cols, detectors, lookback).withColumn(
        "is_alert", is_alert
    )


def alert_message() -> Column:
    """Format the alert message for a row of :func:`detect_anomalies` output."""
    return F.format_string(
        "Time: %s\nMetric: %s\nValue: %s\nDeviation from the previous slot: %s",
        time_label("period"),
        F.col("metric"),
        format_number_label("value"),
        format_decimal_label("deviation_pct"),
    )


def alert_records(anomaly_results: DataFrame) -> DataFrame:
    """Return the alerts from :func:`detect_anomalies` output, each with its IQR band and message."""
    alerts = anomaly_results.filter("is_alert")
    return alerts.select(
        "metric",
        "period",
        "value",
        *IQR.band(),
        "deviation_pct",
        alert_message().alias("message"),
    )


def _smooth_bound(
    bound: Column,
    series_window: WindowSpec,
    length: int,
    lookback: timedelta | None,
    centered: bool,
) -> Column:
    following_rows = (length - 1) // 2 if centered else 0
    if lookback is None:
        return F.avg(bound).over(
            series_window.rowsBetween(-(length // 2), following_rows)
        )
    # Older raw bands depend on older values, so only the most recent ones fit the lookback. Try the widest frame first.
    cutoff = F.col("period") - F.lit(lookback)
    frame_averages = [
        F.when(
            F.lag("period", length + preceding_rows).over(series_window) > cutoff,
            F.avg(bound).over(
                series_window.rowsBetween(-preceding_rows, following_rows)
            ),
        )
        for preceding_rows in range(length // 2, -1, -1)
    ]
    return F.coalesce(*frame_averages)
