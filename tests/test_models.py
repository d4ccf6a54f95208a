"""Validate fitted models against grid search, injected effects and holdout error."""

import math
import random

import numpy as np
import pandas as pd
import pytest

from feedpulse.operators import fitting
from feedpulse.plans import responders
from feedpulse.plans.common_sql import order_by_latest
from feedpulse.plans.comparisons_sql import (
    EXPERIMENT_WEEK_FILTER,
    UNTREATED_WEEK_FILTER,
)
from feedpulse.plans.responders_sql import USER_CTR_SHIFT
from feedpulse.sources.outputs import CSV_FORMAT
from feedpulse.sources.schemas import ATTRIBUTES
from tests import brute_force
from tests.builders import unit_rows, write_tables
from tests.compare import run_sql


@pytest.fixture(scope="module")
def counts(sample_dir):
    """Return trials and successes per unit for the sample groups and synthetic edge-case groups."""
    rng = np.random.default_rng(5)
    trials = rng.integers(1, 400, 300)
    edge_cases = [
        [(1, 1)],
        [(3, 0), (5, 0)],
        [(4, 4), (9, 0), (2, 2), (7, 0)],
        list(zip(trials, rng.binomial(trials, 0.2))),
        list(zip(trials, rng.binomial(trials, rng.choice([0.1, 0.4], 300)))),
        [
            *zip(trials, rng.binomial(trials, rng.beta(8, 30, 300))),
            (30_000, 3),
            (900, 900),
        ],
    ]
    groups = {10 + index: case for index, case in enumerate(edge_cases)}
    for group, members in brute_force.units_by_group(
        sample_dir, EXPERIMENT_WEEK_FILTER
    ).items():
        groups[group] = [
            (unit.views, min(unit.likes, unit.views)) for unit in members if unit.views
        ]
    rows = [
        (group, user, *map(int, unit))
        for group, members in groups.items()
        for user, unit in enumerate(members)
    ]
    return pd.DataFrame(
        rows, columns=["exp_group", "user_id", "trials", "successes"]
    ).astype({"exp_group": "int32"})


def beta_binomial_likelihood(units, mean, alpha):
    def log_beta(a, b):
        return math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)

    a, b = mean * alpha, (1 - mean) * alpha
    return sum(
        log_beta(a + k, b + n - k) - log_beta(a, b)
        for n, k in zip(units["trials"], units["successes"])
    )


def component_likelihoods(units, ctr):
    n = units["trials"].to_numpy()
    k = units["successes"].to_numpy()
    return np.multiply.outer(np.log(ctr), k) + np.multiply.outer(np.log1p(-ctr), n - k)


def test_beta_binomial_fit_is_no_worse_than_grid_or_local_search(spark, counts):
    fits = fitting.fit_beta_binomial(spark.createDataFrame(counts)).collect()
    assert {fit.exp_group: fit.units for fit in fits} == counts[
        "exp_group"
    ].value_counts().to_dict()
    means = [*fitting.PRIOR_CTR_RANGE, *np.linspace(0.05, 0.95, 19)]
    grid = [
        (mean, alpha)
        for mean in means
        for alpha in np.geomspace(*fitting.ALPHA_RANGE, 19)
    ]
    for fit in fits:
        units = counts[counts["exp_group"] == fit.exp_group]
        assert 1e-6 <= fit.prior_ctr <= 1 - 1e-6 and 0.01 <= fit.alpha <= 10_000
        recomputed = beta_binomial_likelihood(units, fit.prior_ctr, fit.alpha)
        assert fit.log_likelihood == pytest.approx(recomputed, rel=1e-12, abs=1e-9)
        local_grid = [
            (
                np.clip(fit.prior_ctr * shift, *fitting.PRIOR_CTR_RANGE),
                np.clip(fit.alpha * scale, *fitting.ALPHA_RANGE),
            )
            for shift in (0.97, 0.995, 1, 1.005, 1.03)
            for scale in (0.7, 0.97, 1, 1.03, 1.4)
        ]
        best = max(
            beta_binomial_likelihood(units, *point) for point in grid + local_grid
        )
        assert fit.log_likelihood >= best - 1e-5 * fit.units


def test_binomial_mixture_fit_is_no_worse_than_grid_search(spark, counts):
    fitted = fitting.fit_binomial_mixture(spark.createDataFrame(counts)).toPandas()
    assert len(fitted) == len(counts)
    ctrs = np.r_[1e-9, 1e-4, np.linspace(0.01, 0.5, 50), 0.75, 1 - 1e-9]
    for _, units in fitted.groupby("exp_group"):
        ((low, high, share),) = (
            units[["low_ctr", "high_ctr", "high_share"]].drop_duplicates().to_numpy()
        )
        assert 0 <= low <= high <= 1
        joint = component_likelihoods(units, np.array([low, high])) + np.log(
            [[1 - share], [share]]
        )
        marginal = np.logaddexp(*joint)
        assert list(units["p_high"]) == pytest.approx(
            np.exp(joint[1] - marginal), abs=1e-9
        )
        log_probs = component_likelihoods(units, ctrs)
        best = max(
            np.logaddexp(
                log_probs[:, None] + math.log1p(-weight), log_probs + math.log(weight)
            )
            .mean(axis=-1)
            .max()
            for weight in (0.003, 0.01, 0.05, 0.1, 0.2, 0.3, 0.4, 0.5)
        )
        assert marginal.mean() >= best - 1e-4


def test_treatment_group_has_lowest_alpha_and_largest_component_separation(
    spark, sample_dir
):
    assert (
        responders.smoothing_prior_fit(spark, sample_dir)
        .orderBy("alpha")
        .first()
        .exp_group
        == 2
    )
    gaps_df = responders.ctr_mixture_fit(spark, sample_dir).selectExpr(
        "exp_group", "low_ctr - high_ctr AS gap"
    )
    assert gaps_df.orderBy("gap").first().exp_group == 2


def test_ctr_fall_model_is_no_worse_than_age_baseline_on_holdout(
    spark, large_sample_dir, tmp_path
):
    expected = run_sql(
        f"""SELECT user_id, direction = 'down' AS fell, user_id % 5 = 0 AS held_out, {", ".join(ATTRIBUTES)}
            FROM ({USER_CTR_SHIFT}) JOIN feed_actions USING (exp_group, user_id)
            WHERE exp_group = 2 AND {UNTREATED_WEEK_FILTER}
            QUALIFY row_number() OVER (PARTITION BY user_id {order_by_latest(*ATTRIBUTES)}) = 1""",
        large_sample_dir,
    ).to_pandas()
    scores = responders.ctr_fall_model(
        spark, large_sample_dir, output=str(tmp_path)
    ).toPandas()
    users = scores.merge(expected).assign(
        decade=lambda pdf: (pdf["age"] // 10).fillna(-99)
    )
    assert len(users) == len(scores) == len(expected)
    assert users["score"].between(0, 1).all()
    assert users.groupby(list(ATTRIBUTES), dropna=False)["score"].nunique().max() == 1
    training = users[~users["held_out"]]
    users["baseline"] = (
        users["decade"]
        .map(training.groupby("decade")["fell"].mean())
        .fillna(training["fell"].mean())
    )
    for reported in spark.read.csv(
        f"{tmp_path}/errors", inferSchema=True, **CSV_FORMAT
    ).collect():
        split = users[users["held_out"] == reported.held_out]
        mse, baseline_mse = (
            ((split[name] - split["fell"]) ** 2).mean()
            for name in ("score", "baseline")
        )
        assert (reported.score_mse, reported.baseline_mse) == pytest.approx(
            (mse, baseline_mse)
        )
        assert mse <= baseline_mse + (0.01 if reported.held_out else 0)
        assert mse < ((training["fell"].mean() - split["fell"]) ** 2).mean()
    influence_df = spark.read.csv(
        f"{tmp_path}/influence", inferSchema=True, **CSV_FORMAT
    )
    assert influence_df.orderBy("influence").tail(1)[0].attribute == "age"


def test_scores_users_when_training_set_is_empty(spark, tmp_path):
    feed = unit_rows("2022-06-06", 5, 2, 1, 1, age=None) + unit_rows(
        "2022-06-13", 5, 2, 0, 1
    )
    assert responders.ctr_fall_model(
        spark, write_tables(tmp_path, feed_actions=feed)
    ).first() == (5, True, True, 0.5)


def test_segment_discovery_finds_and_confirms_only_injected_effects(spark, tmp_path):
    rng, feed = random.Random(2), []
    for user in range(2400):
        attrs = {
            "os": rng.choice(["iOS", "Android"]),
            "age": rng.choice([17, 34, None]),
            "gender": rng.randrange(2),
        }
        lift = (
            0.3
            if (attrs["os"], attrs["age"]) == ("iOS", 17)
            else -0.2 if attrs["age"] is None else 0
        )
        group = rng.choice([1, 2])
        likes = sum(rng.random() < 0.3 + lift * (group == 2) for _ in range(10))
        feed += unit_rows("2022-06-13", user, group, likes, 10, **attrs)
    segments = responders.responder_segment_discovery(
        spark, write_tables(tmp_path, feed_actions=feed)
    ).collect()
    best = {row.direction: row for row in segments if row.place == 1}
    assert (best["up"].segment, best["down"].segment) == (
        "os=iOS and age=10..19",
        "age=unknown",
    )
    assert (best["up"].check_effect, best["down"].check_effect) == pytest.approx(
        (0.3, -0.2), abs=0.05
    )
    assert best["up"].confirmed and best["down"].confirmed
    assert not any(
        "country" in row.segment or ("age=30" in row.segment and row.confirmed)
        for row in segments
    )


@pytest.mark.parametrize(
    "job",
    [
        responders.smoothing_prior_fit,
        responders.ctr_mixture_fit,
        responders.ctr_fall_model,
        responders.responder_segment_discovery,
    ],
)
def test_models_return_no_rows_for_empty_input(spark, empty_dir, job):
    assert job(spark, empty_dir).isEmpty()


def test_mixture_separates_close_rates_with_large_trial_counts(spark):
    trials, rates = 300_000, np.array([0.200, 0.202])
    successes = np.random.default_rng(5).binomial(trials, rates.repeat(200))

    def log_likelihood(low, high, share):
        components = ((1 - share, low), (share, high))
        log_joints = (
            np.log(w) + successes * np.log(p) + (trials - successes) * np.log1p(-p)
            for w, p in components
        )
        return np.logaddexp(*log_joints).mean()

    rows = [(1, user, trials, int(count)) for user, count in enumerate(successes)]
    counts_df = spark.createDataFrame(
        rows, "exp_group int, user_id long, trials long, successes long"
    )
    fit = fitting.fit_binomial_mixture(counts_df).first()
    assert log_likelihood(fit.low_ctr, fit.high_ctr, fit.high_share) >= log_likelihood(
        *rates, 0.5
    )
