"""Estimate each test's statistical power at a given sample size by resampling users with replacement.

Each group's users are sorted by their counts, and a replicate samples indices into that order. Replicates are
batched into trials with a bounded number of draws, whose indices are deterministic given the seed. Each task can
therefore shuffle only the users a trial sampled, and no trial holds more of a group than it samples.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.functions.measures import FLOAT_TOLERANCE
from feedpulse.functions.tails import normal_two_sided_p_value
from feedpulse.operators.ordering import with_running_total
from feedpulse.operators.ratios import SMOOTHING_VIEWS
from feedpulse.operators.significance import with_welch_test
from feedpulse.operators.units import PAIR_KEYS, Pair

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

METHODS = ("welch", "mann_whitney", "smoothed", "linearized")

_DRAWS_PER_ARM = 2**18
_STATISTICS = ("mean_control", "var_control", "mean_treatment", "var_treatment", "z")

# A batch of replicates: (seed, control group, treatment group, sample size, first replicate, replicate count).
Trial = tuple[int, int, int, int, int, int]


def run_resampled_tests(
    units: DataFrame,
    pairs: Sequence[Pair],
    sample_sizes: Sequence[int],
    num_replicates: int,
    seed: int,
) -> DataFrame:
    """Compute the p-value ``p`` per pair, sample size ``k``, replicate and ``method``. Excludes users without views."""
    if min(sample_sizes, default=2) < 2:
        raise ValueError("a sample needs at least two users")
    trials = [
        (seed, *pair, k, start, min(replicates_per_trial, num_replicates - start))
        for pair, k in product(
            dict.fromkeys(map(tuple, pairs)), dict.fromkeys(sample_sizes)
        )
        for replicates_per_trial in [max(1, _DRAWS_PER_ARM // k)]
        for start in range(0, num_replicates, replicates_per_trial)
    ]
    frequencies = (
        units.where("views > 0")
        .groupBy("exp_group", "likes", "views")
        .agg(F.count("*").alias("users"))
    )
    cumulative_counts = with_running_total(
        frequencies, ["exp_group"], ["likes", "views"], F.col("users")
    )

    def sample_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for trial_id, trial in enumerate(trials):
                sampled_rows = batch.filter(_build_sample_mask(batch, trial))
                yield sampled_rows.append_column(
                    "trial", pa.repeat(trial_id, len(sampled_rows))
                )

    def run_trial(sampled_rows: pa.Table) -> pa.Table:
        return _compute_test_statistics(
            sampled_rows.sort_by("preceding"), trials[sampled_rows["trial"][0].as_py()]
        )

    fields = ["control_group int", "treatment_group int", "k int", "method string"]
    replicate_stats = (
        cumulative_counts.mapInArrow(
            sample_batches, f"{cumulative_counts.schema.toDDL()}, trial bigint"
        )
        .repartition(units.sparkSession.sparkContext.defaultParallelism, "trial")
        .groupBy("trial")
        .applyInArrow(
            run_trial, ", ".join([*fields, *(f"{name} double" for name in _STATISTICS)])
        )
    )
    results = with_welch_test(
        replicate_stats.selectExpr("*", "k AS n_control", "k AS n_treatment")
    )
    return results.select(
        *PAIR_KEYS,
        "k",
        "method",
        F.coalesce("p", normal_two_sided_p_value(F.col("z"))).alias("p"),
    )


def _sample_indices(trial: Trial, arm: int, num_users: int) -> np.ndarray:
    """Sample user indices with replacement, returning one row per replicate."""
    *_, k, _, num_replicates = trial
    return np.random.default_rng([value % 2**64 for value in (*trial, arm)]).integers(
        num_users, size=(num_replicates, k)
    )


def _build_sample_mask(batch: pa.RecordBatch, trial: Trial) -> np.ndarray:
    groups, offsets, user_counts, totals = (
        batch[name].to_numpy() for name in ("exp_group", "preceding", "users", "total")
    )
    is_sampled = np.zeros(len(batch), bool)
    for arm, group in enumerate(trial[1:3]):
        if (in_group := groups == group).any():
            indices = np.sort(
                _sample_indices(trial, arm, totals[in_group][0]), axis=None
            )
            is_sampled |= in_group & (
                np.searchsorted(indices, offsets)
                < np.searchsorted(indices, offsets + user_counts)
            )
    return is_sampled


def _compute_test_statistics(sampled_rows: pa.Table, trial: Trial) -> pa.Table:
    """Return one row of statistics per replicate and method. Statistics are null if either group is empty."""
    _, control, treatment, k, _, num_replicates = trial
    samples = []
    for arm, group in enumerate((control, treatment)):
        if group_rows := sampled_rows.filter(pc.field("exp_group") == group):
            row_indices = (
                np.searchsorted(
                    group_rows["preceding"],
                    _sample_indices(trial, arm, group_rows["total"][0].as_py()),
                    "right",
                )
                - 1
            )
            samples.append(
                (
                    group_rows["likes"].to_numpy()[row_indices],
                    group_rows["views"].to_numpy()[row_indices],
                )
            )
    stats = np.full((len(_STATISTICS), len(METHODS), num_replicates), np.nan)
    if len(samples) == 2:
        likes, views = np.stack(samples, axis=1)
        pooled_ctr = likes.sum(axis=2, keepdims=True) / views.sum(axis=2, keepdims=True)
        ctrs = likes / views
        smoothed_ctrs = (likes + SMOOTHING_VIEWS * pooled_ctr) / (
            views + SMOOTHING_VIEWS
        )
        stats[:-1, METHODS.index("welch")] = _compute_moments(ctrs, ctrs)
        stats[:-1, METHODS.index("smoothed")] = _compute_moments(
            smoothed_ctrs, smoothed_ctrs
        )
        stats[:-1, METHODS.index("linearized")] = _compute_moments(
            likes - views * pooled_ctr[0], likes
        )
        stats[-1, METHODS.index("mann_whitney")] = _compute_mann_whitney_z(ctrs)
    labels = {"control_group": control, "treatment_group": treatment, "k": k}
    columns = {
        name: np.full(stats[0].size, label, np.int32) for name, label in labels.items()
    }
    columns["method"] = np.repeat(METHODS, num_replicates)
    return pa.table(
        columns
        | {
            name: pa.array(values.ravel(), from_pandas=True)
            for name, values in zip(_STATISTICS, stats)
        }
    )


def _compute_moments(values: np.ndarray, operands: np.ndarray) -> np.ndarray:
    """Compute mean and variance per arm and replicate. Variance is 0 if the range is within the operands' rounding error."""
    has_variance = np.ptp(values, axis=2) > FLOAT_TOLERANCE * operands.max(axis=2)
    return np.stack(
        [values.mean(axis=2), values.var(axis=2, ddof=1) * has_variance], axis=1
    ).reshape(4, -1)


def _compute_mann_whitney_z(values: np.ndarray) -> np.ndarray:
    """Compute each replicate's Mann-Whitney z-score with tie and continuity corrections, or NaN if all values tie."""
    k, z_scores = values.shape[2], []
    for control, treatment in zip(*np.sort(values, axis=2)):
        u = (
            np.searchsorted(control, treatment).sum()
            + np.searchsorted(control, treatment, "right").sum()
        ) / 2
        tie_counts = np.unique_counts(np.append(control, treatment)).counts.astype(
            float
        )
        variance = (
            k
            * k
            / 12
            * (2 * k + 1 - (tie_counts**3 - tie_counts).sum() / (2 * k) / (2 * k - 1))
        )
        z_scores.append(
            (abs(u - k * k / 2) - 0.5) / np.sqrt(variance)
            if len(tie_counts) > 1
            else np.nan
        )
    return np.array(z_scores)
