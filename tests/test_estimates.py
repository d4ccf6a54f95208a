"""Test approximate aggregations against exact results."""

from datetime import date

import pytest

from feedpulse.functions.periods import DateRange
from feedpulse.operators import sketches
from feedpulse.plans import audience, audience_sql, experiments
from feedpulse.plans.experiments_sql import EXPERIMENT_UNITS
from tests.compare import rows_of, run_sql


def assert_close_to_exact(estimates_df, sql, data_dir):
    """Assert that the keys match exactly and at least 99% of user counts are within 3% or 2 users."""
    exact = {
        row[:-1]: row[-1] for row in zip(*run_sql(sql, data_dir).to_pydict().values())
    }
    estimated = {row[:-1]: row[-1] for row in rows_of(estimates_df)}
    assert estimated.keys() == exact.keys()
    errors = [
        (abs(estimated[key] - user_count), user_count)
        for key, user_count in exact.items()
    ]
    assert all(error <= max(5, 0.1 * user_count) for error, user_count in errors)
    assert sum(
        error <= max(2, 0.03 * user_count) for error, user_count in errors
    ) >= 0.99 * len(errors)


@pytest.mark.parametrize("data", ["large_sample_dir", "awkward_dir", "empty_dir"])
def test_audience_estimates_are_within_tolerance(spark, request, data):
    data_dir = request.getfixturevalue(data)
    assert_close_to_exact(
        audience.approx_active_users(spark, data_dir),
        audience_sql.EXACT_ACTIVE_USERS,
        data_dir,
    )
    rollup_df = audience.approx_audience_rollup(spark, data_dir)
    assert_close_to_exact(rollup_df, audience_sql.EXACT_AUDIENCE_ROLLUP, data_dir)


def test_rollup_uses_stored_sketches_without_raw_logs(
    spark, awkward_dir, empty_dir, tmp_path
):
    for dates in (
        DateRange(date(2022, 5, 1), date(2022, 6, 14)),
        DateRange(date(2022, 6, 10), date(2022, 7, 1)),
    ):
        audience.approx_audience_rollup(spark, awkward_dir, dates, str(tmp_path))
    rollup_df = audience.approx_audience_rollup(spark, empty_dir, target=str(tmp_path))
    assert_close_to_exact(rollup_df, audience_sql.EXACT_AUDIENCE_ROLLUP, awkward_dir)


def test_sketch_size_is_bounded_for_millions_of_users(spark):
    events_df = spark.range(3_000_000).selectExpr(
        "id AS user_id",
        "'feed' AS log_name",
        "DATE '2022-06-01' AS event_date",
        "'ads' AS source",
    )
    size_bytes, estimated_users = (
        sketches.build_daily_sketches(events_df)
        .selectExpr("length(sketch)", "hll_sketch_estimate(sketch)")
        .first()
    )
    assert size_bytes < 17_000
    assert estimated_users == pytest.approx(3_000_000, rel=0.03)


@pytest.mark.parametrize("data", ["large_sample_dir", "awkward_dir"])
def test_quantile_rank_error_is_within_one_percent(spark, request, data):
    data_dir = request.getfixturevalue(data)
    ctr_by_arm = (
        run_sql(EXPERIMENT_UNITS, data_dir)
        .to_pandas()
        .dropna()
        .groupby(["experiment_id", "arm"])["ctr"]
    )
    quantiles = rows_of(experiments.approx_ctr_quantiles(spark, data_dir))
    assert [row[:3] for row in quantiles] == [
        (*arm, pct) for arm in ctr_by_arm.groups for pct in (5, 25, 50, 75, 95)
    ]
    for experiment, arm, pct, n, ctr in quantiles:
        values = ctr_by_arm.get_group((experiment, arm))
        assert n == len(values)
        assert (values < ctr).sum() <= (pct + 1) * n / 100 + 1
        assert (values <= ctr).sum() >= (pct - 1) * n / 100 - 1
