"""Models of how the probability of a like varies between users, fitted per experiment group.

Spark aggregates each group's users into a frequency table whose size is bounded regardless of user count.
A single task fits the parameters on that table, and Spark then applies them to every user.
"""

from __future__ import annotations

import math
import sys
import warnings
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedpulse.functions.measures import totals
from feedpulse.operators.joins import join_lookup
from feedpulse.scratch import materialize, materialize_to_parquet

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PRIOR_CTR_RANGE = (1e-6, 1 - 1e-6)
ALPHA_RANGE = (0.01, 10_000.0)

# Mixture initialization bins units by trial count (relative bin width of about 1/32) and by rate
# (bin width of about 1/8 of a standard error).
_BINS_PER_LOG_UNIT = 32
_BINS_PER_STD_ERROR = 8
# EM converges when no group's mean log likelihood improves by the tolerance, and warns at the iteration limit.
_EM_TOLERANCE = 1e-6
_MAX_EM_ITERATIONS = 100
_MIXTURE_PARAMS = ("low_ctr", "high_ctr", "high_share")
# Mixture parameters are clipped to [epsilon, 1 - epsilon] to avoid log(0).
_PROBABILITY_EPSILON = 1e-15


def binomial_counts(units: DataFrame) -> DataFrame:
    """Return ``trials`` (views) and ``successes`` (likes, capped at views) for each unit with views."""
    return units.where("views > 0").selectExpr(
        "exp_group", "user_id", "views AS trials", "least(likes, views) AS successes"
    )


def fit_beta_binomial(counts: DataFrame) -> DataFrame:
    """Fit each group's beta prior by maximum likelihood, returning its mean ``prior_ctr`` and strength ``alpha``.

    The likelihood depends only on the frequencies of the success, failure and trial counts.
    A group with V views has at most about sqrt(2V) distinct values of each.
    """
    tallies = (
        counts.withColumn("failures", F.col("trials") - F.col("successes"))
        .unpivot("exp_group", ["successes", "failures", "trials"], "kind", "amount")
        .groupBy("exp_group", "kind", "amount")
        .agg(F.count("*").alias("units"))
    )
    schema = "exp_group int, units bigint, prior_ctr double, alpha double, log_likelihood double"
    return tallies.groupBy("exp_group").applyInPandas(_fit_beta_prior, schema)


def fit_binomial_mixture(counts: DataFrame) -> DataFrame:
    """Fit a binomial mixture with low-CTR and high-CTR components per group, and add each unit's posterior ``p_high``.

    A single task selects the best of multiple initializations on binned counts. Spark then runs
    expectation-maximization (EM) on the exact counts until convergence.
    """
    counts = materialize(counts)
    frequencies = materialize(
        counts.groupBy("exp_group", "trials", "successes").agg(
            F.count("*").alias("units")
        )
    )
    mixtures = _initialize_mixtures(frequencies)
    prev_log_likelihood = None
    for _ in range(_MAX_EM_ITERATIONS):
        mixtures = materialize_to_parquet(
            _run_em_step(join_lookup(frequencies, mixtures.drop("fit"), ["exp_group"])),
            "mixtures",
        )
        # EM never decreases a group's likelihood, so the total improvement bounds each group's improvement.
        log_likelihood = mixtures.selectExpr("coalesce(sum(fit), 0)").first()[0]
        if (
            prev_log_likelihood is not None
            and log_likelihood - prev_log_likelihood < _EM_TOLERANCE
        ):
            break
        prev_log_likelihood = log_likelihood
    else:
        warnings.warn(
            f"the mixture still improved after {_MAX_EM_ITERATIONS} steps",
            RuntimeWarning,
            stacklevel=2,
        )
    log_low, log_high = _log_joint_probabilities()
    return join_lookup(counts, mixtures.drop("fit"), ["exp_group"]).withColumn(
        "p_high", 1 / (1 + F.exp(log_low - log_high))
    )


def _initialize_mixtures(frequencies: DataFrame) -> DataFrame:
    size_bin = F.floor(F.log("trials") * _BINS_PER_LOG_UNIT)
    # The variance-stabilizing transform 2 * asin(sqrt(rate)) has a standard error of 1 / sqrt(trials).
    scaled_rate = (
        2
        * F.asin(F.sqrt(F.col("successes") / F.col("trials")))
        * F.exp(size_bin / _BINS_PER_LOG_UNIT / 2)
    )
    cells = (
        frequencies.select(
            "exp_group",
            size_bin.alias("size_cell"),
            F.floor(scaled_rate * _BINS_PER_STD_ERROR).alias("rate_cell"),
            "units",
            F.expr("units * (trials - successes) AS failures"),
            F.expr("units * successes AS successes"),
        )
        .groupBy("exp_group", "size_cell", "rate_cell")
        .agg(*totals("units", "successes", "failures"))
    )
    schema = ", ".join(
        ["exp_group int", *(f"{name} double" for name in _MIXTURE_PARAMS)]
    )
    return cells.groupBy("exp_group").applyInPandas(_fit_multistart_em, schema)


def _run_em_step(frequencies: DataFrame) -> DataFrame:
    """Run one EM step, returning updated parameters and ``fit``, the mean log likelihood of the input parameters."""
    log_low, log_high = _log_joint_probabilities()
    units = F.col("units")
    low_weight = units / (1 + F.exp(log_high - log_low))
    high_weight = units / (1 + F.exp(log_low - log_high))
    log_marginal = F.greatest(log_low, log_high) + F.log1p(
        F.exp(-F.abs(log_high - log_low))
    )

    def clipped_ratio(numerator: Column, denominator: Column) -> Column:
        return F.least(
            F.greatest(
                F.try_divide(F.sum(numerator), F.sum(denominator)),
                F.lit(_PROBABILITY_EPSILON),
            ),
            F.lit(1 - _PROBABILITY_EPSILON),
        )

    first_ctr, second_ctr = (
        clipped_ratio(weight * F.col("successes"), weight * F.col("trials"))
        for weight in (low_weight, high_weight)
    )
    return frequencies.groupBy("exp_group").agg(
        F.least(first_ctr, second_ctr).alias("low_ctr"),
        F.greatest(first_ctr, second_ctr).alias("high_ctr"),
        F.when(first_ctr <= second_ctr, clipped_ratio(high_weight, units))
        .otherwise(clipped_ratio(low_weight, units))
        .alias("high_share"),
        (F.sum(units * log_marginal) / F.sum(units)).alias("fit"),
    )


def _log_joint_probabilities() -> tuple[Column, Column]:
    """Return the log joint probabilities of a row's counts and each mixture component, as (low, high)."""
    log_likelihood_sql = "successes * ln({0}) + (trials - successes) * log1p(-{0})"
    log_low = F.expr(log_likelihood_sql.format("low_ctr"))
    log_high = F.expr(log_likelihood_sql.format("high_ctr"))
    return log_low + F.log1p(-F.col("high_share")), log_high + F.log("high_share")


def _fit_beta_prior(tallies: pd.DataFrame) -> pd.DataFrame:
    log_gamma = np.frompyfunc(math.lgamma, 1, 1)
    tallies_by_kind = {
        kind: (rows["amount"].to_numpy(float), rows["units"].to_numpy(float))
        for kind, rows in tallies.sort_values("amount").groupby("kind")
    }

    def sum_log_rising_factorials(kind: str, base: float) -> float:
        amounts, units = tallies_by_kind[kind]
        return units @ (log_gamma(amounts + base).astype(float) - math.lgamma(base))

    def log_likelihood(mean: float, alpha: float) -> float:
        log_numerator = sum_log_rising_factorials(
            "successes", mean * alpha
        ) + sum_log_rising_factorials("failures", (1 - mean) * alpha)
        return log_numerator - sum_log_rising_factorials("trials", alpha)

    def fit_mean(alpha: float) -> float:
        return _golden_section_search(
            lambda mean: log_likelihood(mean, alpha), *PRIOR_CTR_RANGE
        )

    def profile_log_likelihood(alpha: float) -> float:
        return log_likelihood(fit_mean(alpha), alpha)

    # The likelihood is unimodal in the mean but may be multimodal in alpha, so grid search first, then refine.
    alpha_grid = np.geomspace(*ALPHA_RANGE, 25)
    best_idx = int(np.argmax([profile_log_likelihood(alpha) for alpha in alpha_grid]))
    alpha = _golden_section_search(
        profile_log_likelihood,
        alpha_grid[max(best_idx - 1, 0)],
        alpha_grid[min(best_idx + 1, len(alpha_grid) - 1)],
        steps=16,
    )
    estimates = {
        "prior_ctr": fit_mean(alpha),
        "alpha": alpha,
        "log_likelihood": profile_log_likelihood(alpha),
    }
    return (
        tallies[["exp_group"]]
        .head(1)
        .assign(units=int(tallies_by_kind["trials"][1].sum()), **estimates)
    )


def _golden_section_search(
    objective: Callable[[float], float], low: float, high: float, steps: int = 32
) -> float:
    """Find the argmax of a unimodal function by golden-section search."""
    inv_phi = (math.sqrt(5) - 1) / 2
    best = low + inv_phi * (high - low)
    best_value = objective(best)
    for _ in range(steps):
        probe = low + inv_phi * (best - low)
        probe_value = objective(probe)
        if probe_value > best_value:
            high, best, best_value = best, probe, probe_value
        else:
            low, high = high, probe
    return best


def _fit_multistart_em(cells: pd.DataFrame) -> pd.DataFrame:
    """Run vectorized multi-start EM. Each initialization splits the binned counts at a different CTR threshold."""
    cells = cells.sort_values(["size_cell", "rate_cell"])
    units, successes, failures = (
        cells[name].to_numpy(float) for name in ("units", "successes", "failures")
    )
    trials = successes + failures
    rates = successes / trials
    unique_rates = np.unique(rates)
    thresholds = np.unique(
        np.r_[
            unique_rates[:3],
            unique_rates[-3:],
            np.quantile(unique_rates, np.linspace(0, 1, 25)),
        ]
    )
    p_high = np.where(rates > thresholds[:, None], 1 - 1e-9, 1e-9)
    responsibilities = np.stack([1 - p_high, p_high])
    log_likelihood = np.full(len(thresholds), -np.inf)
    for _ in range(500):
        ctr = np.clip(
            responsibilities
            @ successes
            / np.maximum(responsibilities @ trials, _PROBABILITY_EPSILON),
            _PROBABILITY_EPSILON,
            1 - _PROBABILITY_EPSILON,
        )
        weights = np.clip(
            responsibilities @ units / units.sum(),
            _PROBABILITY_EPSILON,
            1 - _PROBABILITY_EPSILON,
        )
        cell_log_likelihood = (
            np.log(ctr)[..., None] * successes + np.log1p(-ctr)[..., None] * failures
        )
        log_joint = np.log(weights)[..., None] + cell_log_likelihood / units
        log_marginal = np.logaddexp(*log_joint)
        responsibilities = np.exp(log_joint - log_marginal)
        log_likelihood, prev_log_likelihood = (
            log_marginal @ units / units.sum(),
            log_likelihood,
        )
        if np.max(log_likelihood - prev_log_likelihood) < 1e-8:
            break
    best_idx = np.argmax(log_likelihood)
    low_idx, high_idx = np.argsort(ctr[:, best_idx])
    estimates = {
        "low_ctr": ctr[low_idx, best_idx],
        "high_ctr": ctr[high_idx, best_idx],
        "high_share": weights[high_idx, best_idx],
    }
    return cells[["exp_group"]].head(1).assign(**estimates)
