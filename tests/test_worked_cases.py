"""Small test cases with hand-computed expected results."""

import math
from datetime import datetime

import pytest

from feedpulse.functions.periods import DAY, SLOT
from feedpulse.operators.units import Pair
from feedpulse.plans import comparisons, experiments, monitoring, reports, responders
from feedpulse.plans.stages import experiment, monitor
from feedpulse.streaming.experiments import stream_experiment_monitor
from tests.builders import (
    experiment_row,
    feed_row,
    message_row,
    unit_rows,
    write_tables,
)
from tests.compare import rows_of

REGISTRY = [experiment_row(1, "2022-06-13", "2022-06-19", 1, 2)]


@pytest.fixture(scope="module")
def equal_ctrs(tmp_path_factory):
    """Write 40 users with different view counts and a CTR of exactly 0.28 in both the experiment and prior weeks."""
    days = ("2022-06-06", "2022-06-13")
    feed = [
        row
        for day in days
        for user in range(1, 41)
        for row in unit_rows(day, user, user % 4, 7 * user, 25 * user)
    ]
    return write_tables(
        tmp_path_factory.mktemp("equal"), feed_actions=feed, experiments=REGISTRY
    )


@pytest.mark.parametrize(
    "job, rows, result",
    [
        (comparisons.experiment_scorecard, "test = 'welch'", "p"),
        (comparisons.linearized_experiment_report, "true", "coalesce(t, dof, p)"),
        (comparisons.history_adjusted_tests, "true", "p"),
        (experiments.transformed_ctr_tests, "true", "welch_p"),
        (experiment.smoothed_tests, "true", "welch_p"),
        (experiment.linearization_gain, "true", "coalesce(ctr_p, linearized_likes_p)"),
        (stream_experiment_monitor, "true", "p"),
    ],
)
def test_welch_result_is_null_for_zero_variance_arms(
    spark, equal_ctrs, job, rows, result
):
    assert set(
        rows_of(job(spark, equal_ctrs).filter(rows).selectExpr(f"{result} AS result"))
    ) == {(None,)}


def test_backtest_alerts_match_monitor_and_are_attributed_to_top_segment(
    spark, tmp_path
):
    baseline_slots = [datetime(2022, 6, 1) + index * SLOT for index in range(24)]
    spike_slot = baseline_slots[11]
    post_gap_slot = baseline_slots[-1] + 2 * DAY
    feed = [
        feed_row(period, 1)
        for period in [*baseline_slots, spike_slot, *[post_gap_slot] * 30]
    ]
    feed += [feed_row(spike_slot, 1, os="Android")] * 3
    messages = [
        message_row(period, 1, 2) for period in [*baseline_slots, post_gap_slot]
    ]
    data_dir = write_tables(tmp_path, feed_actions=feed, message_actions=messages)
    # The burst after the gap has no history in the preceding 24 hours, so the monitor cannot evaluate it.
    for job in (monitoring.alert_backtest, monitor.alert_messages):
        assert rows_of(job(spark, data_dir).select("metric", "period", "value")) == [
            ("views", spike_slot, 5)
        ]
    attribution_df = monitoring.alert_attribution(spark, data_dir, ["os"])
    assert rows_of(attribution_df) == [("views", spike_slot, "os", "Android", 3, 0.75)]


def test_spillover_counts_only_cross_arm_messages_during_experiment(spark, tmp_path):
    feed = [
        feed_row("2022-06-13", user, exp_group=group)
        for user, group in {1: 1, 2: 1, 3: 2, 4: 2}.items()
    ]
    sent = [
        ("06-14", 1, 3),
        ("06-19", 2, 3),
        ("06-14", 3, 4),
        ("06-12", 1, 4),
        ("06-20", 4, 1),
        ("06-14", 9, 2),
    ]
    messages = [
        message_row(f"2022-{day}", sender, receiver) for day, sender, receiver in sent
    ]
    data_dir = write_tables(
        tmp_path, feed_actions=feed, message_actions=messages, experiments=REGISTRY
    )
    assert rows_of(experiments.arm_spillover(spark, data_dir)) == [
        (1, "control", 2, 0, 0),
        (1, "treatment", 2, 1, 0.5),
    ]


def test_delta_method_interval_matches_mean_ctr_interval_for_equal_views(
    spark, tmp_path
):
    users = {1: (1, 1), 2: (1, 3), 3: (2, 2), 4: (2, 6)}
    feed = [
        row
        for user, (group, likes) in users.items()
        for row in unit_rows("2022-06-13", user, group, likes, 10)
    ]
    data_dir = write_tables(tmp_path, feed_actions=feed, experiments=REGISTRY)
    actual = experiments.ctr_delta_intervals(spark, data_dir).first()
    se = math.sqrt(0.02 / 2 + 0.08 / 2)
    assert (actual.effect, actual.standard_error, actual.ci_high) == pytest.approx(
        (0.2, se, 0.2 + 1.959964 * se)
    )


def test_covariate_adjustment_preserves_effect_and_reduces_standard_error(
    spark, tmp_path
):
    # (group, pre-period likes, experiment likes), each out of ten views. Covariates are -1 and 1; the slope is 1.5.
    users = {1: (1, 1, 1), 2: (1, 3, 3), 3: (2, 1, 2), 4: (2, 3, 6)}
    feed = []
    for user, (group, pre_likes, likes) in users.items():
        feed += unit_rows("2022-06-06", user, group, pre_likes, 10) + unit_rows(
            "2022-06-13", user, group, likes, 10
        )
    results_df = comparisons.history_adjusted_tests(
        spark, write_tables(tmp_path, feed_actions=feed), pairs=[Pair(1, 2)]
    )
    actual = {
        row.method: (row.effect, row.standard_error**2) for row in results_df.collect()
    }
    assert actual == {
        "plain": pytest.approx((2, 1 + 4)),
        "adjusted": pytest.approx((2, 0.25 + 0.25)),
    }


def test_homogeneous_treatment_effect_yields_no_responder_segments(spark, tmp_path):
    feed = []
    for user in range(1200):
        group = 1 + user % 2
        likes = 2 + 4 * (user % 2) + (user % 50 < 2)
        feed += unit_rows("2022-06-13", user, group, likes, 10)
    assert responders.responder_segment_discovery(
        spark, write_tables(tmp_path, feed_actions=feed)
    ).isEmpty()


def test_slot_timeline_is_sorted_by_period(spark, sample_dir, as_if_huge):
    periods = [row.period for row in monitor.slot_timeline(spark, sample_dir).collect()]
    assert len(periods) > 1000 and periods == sorted(periods)


@pytest.mark.parametrize(
    "job, columns",
    [
        (reports.feed_report, ["event_date", "dau"]),
        (monitoring.anomaly_alert_run, ["metric", "value"]),
    ],
)
def test_approximate_distinct_user_counts_are_close_to_exact(
    spark, sample_dir, job, columns
):
    exact, approx = (
        dict(job(spark, sample_dir, approximate=flag).select(columns).collect())
        for flag in (False, True)
    )
    assert exact and approx == pytest.approx(exact, rel=0.03)
