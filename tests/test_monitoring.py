"""Tests for the anomaly detectors and the 15-minute alerting job."""

import random
from datetime import datetime, timedelta

import pandas as pd
import pytest

from feedpulse.functions.periods import DAY, SLOT
from feedpulse.operators.bands import (
    IQR,
    SIGMA,
    IqrDetector,
    SigmaDetector,
    detect_anomalies,
    with_bands,
)
from feedpulse.plans import monitoring
from tests.builders import feed_row, message_row, write_tables
from tests.compare import rows_of

STABLE_SERIES = [100, 102, 98, 101, 99, 100, 103, 97, 100, 101, 99]
START = datetime(2022, 6, 27, 16)


def make_series(spark, **series):
    rows = [
        (name, START + index * SLOT, None if value is None else float(value))
        for name, values in series.items()
        for index, value in enumerate(values)
    ]
    return spark.createDataFrame(
        rows, "metric string, period timestamp_ntz, value double"
    )


def logs_with_views(data_dir, views_per_slot):
    """Write logs for one user with the given views per slot and one message in each non-empty slot."""
    slots = [
        (START + index * SLOT, views)
        for index, views in enumerate(views_per_slot)
        if views
    ]
    return write_tables(
        data_dir,
        feed_actions=[
            feed_row(period, 1) for period, views in slots for _ in range(views)
        ],
        message_actions=[message_row(period, 1, 2) for period, _ in slots],
    )


def test_alert_requires_both_detectors(spark):
    series_df = make_series(
        spark,
        calm=[*STABLE_SERIES, 100],
        dip=[*STABLE_SERIES, 93],
        edge=[*STABLE_SERIES, 106.875],
        spike=[*STABLE_SERIES, 150],
    )
    latest_df = detect_anomalies(series_df, ["metric"]).where(
        f"period = '{START + len(STABLE_SERIES) * SLOT}'"
    )
    assert rows_of(
        latest_df.select("metric", SIGMA.fires(), IQR.fires(), "is_alert")
    ) == [
        ("calm", False, False, False),
        ("dip", True, False, False),
        ("edge", True, False, False),
        ("spike", True, True, True),
    ]
    spike = (
        latest_df.where("is_alert")
        .select("sigma_low", "sigma_up", "iqr_low", "iqr_up", "deviation_pct")
        .first()
    )
    assert tuple(spike) == pytest.approx(
        (93.428035, 106.571965, 92.875, 106.875, 51.515152)
    )


@pytest.mark.parametrize("length", [4, 5, 7])
def test_centered_bands_match_pandas_rolling_windows(spark, length):
    rng = random.Random(length)
    values = [None if index == 20 else rng.randrange(30) for index in range(45)]
    detectors = [
        SigmaDetector(length=length, width=2.0),
        IqrDetector(length=length, width=1.5),
    ]
    bands_df = with_bands(
        make_series(spark, views=values), ["metric"], detectors, centered=True
    )
    actual = bands_df.toArrow().sort_by("period").to_pandas()
    trailing = pd.Series(values, dtype=float).rolling(length, closed="left")
    raw_bounds = {
        "sigma_up": trailing.mean() + 2 * trailing.std(),
        "iqr_low": 2.5 * trailing.quantile(0.25) - 1.5 * trailing.quantile(0.75),
    }
    for name, bound in raw_bounds.items():
        expected = [
            bound[max(index - length // 2, 0) : index + (length + 1) // 2].mean()
            for index in bound.index
        ]
        assert list(actual[name]) == pytest.approx(expected, nan_ok=True)


def test_lookback_matches_filtering_out_older_rows(spark):
    rng = random.Random(1)
    periods = [
        START + timedelta(hours=hours) for hours in sorted(rng.sample(range(150), 55))
    ]
    points = [(period, float(rng.randrange(50))) for period in periods]
    window_rows = [
        (end, period, value)
        for end in periods
        for period, value in points
        if end - DAY < period <= end
    ]
    columns = ["period", "sigma_low", "iqr_up"]
    windows_df = spark.createDataFrame(
        window_rows, "last timestamp_ntz, period timestamp_ntz, value double"
    )
    expected = with_bands(windows_df, ["last"]).where("period = last")
    full_df = windows_df.where("period = last").selectExpr(
        "'views' AS metric", "period", "value"
    )
    assert rows_of(
        with_bands(full_df, ["metric"], lookback=DAY).select(columns)
    ) == rows_of(expected.select(columns))


def test_alert_is_written_once_with_message_and_chart(spark, tmp_path):
    data_dir = logs_with_views(tmp_path / "data", [*STABLE_SERIES, 150])
    output = str(tmp_path / "monitor")
    for minute in (7, 7, 22):
        monitoring.anomaly_alert_run(
            spark, data_dir, datetime(2022, 6, 27, 19, minute), output
        )
    (alert,) = spark.read.parquet(f"{output}/alerts").collect()
    assert alert.message.splitlines() == [
        "Time: 27.06.2022 18:45",
        "Metric: views",
        "Value: 150",
        "Deviation from the previous slot: 51.52%",
    ]
    chart = rows_of(
        spark.read.parquet(f"{output}/charts").select(
            "metric", "period", "value", "low", "up"
        )
    )
    assert [row[2] for row in chart] == [*STABLE_SERIES, 150]
    assert chart[-1][3:] == (92.875, 106.875)


def test_incomplete_slot_is_not_evaluated(spark, tmp_path):
    data_dir = logs_with_views(tmp_path, [*STABLE_SERIES, 150])
    result_df = monitoring.anomaly_alert_run(
        spark, data_dir, datetime(2022, 6, 27, 18, 59)
    )
    assert set(rows_of(result_df.select("period", "is_alert"))) == {
        (datetime(2022, 6, 27, 18, 30), False)
    }


def test_total_outage_alerts_only_when_gaps_are_filled(spark, tmp_path):
    data_dir = logs_with_views(tmp_path, [*STABLE_SERIES, 0, 100])
    outage_start = START + len(STABLE_SERIES) * SLOT
    assert monitoring.alert_backtest(spark, data_dir).isEmpty()
    alerts_df = monitoring.gap_filled_alerts(spark, data_dir).select(
        "metric", "period", "direction"
    )
    assert ("views", outage_start, "down") in rows_of(alerts_df)
    assert ("both", outage_start, outage_start + SLOT, 1) in rows_of(
        monitoring.slot_outages(spark, data_dir)
    )
