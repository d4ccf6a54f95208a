"""Sparse logistic regression with a counterfactual logit pairing penalty."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np

# Each round starts with a sweep over all features. Its remaining sweeps cover only the active (non-zero) ones.
_ROUNDS, _SWEEPS_PER_ROUND = 8, 12
_MAX_STEP_SIZE = 0.5


class Example(NamedTuple):
    """A training example: ``features`` (one entry per occurrence), ``label`` and the count of ``texts`` with both."""

    features: Sequence[int]
    label: int
    texts: int


class CounterfactualDelta(NamedTuple):
    """The features removed (``lost``) and added (``gained``) by counterfactuals, and their total ``weight``."""

    lost: Sequence[int]
    gained: Sequence[int]
    weight: float


@dataclass(frozen=True)
class Penalties:
    """Coefficients of the penalties added to the summed log loss: squared logit difference per pair, L1 and L2."""

    counterfactual: float = 1.0
    lasso: float = 0.3
    ridge: float = 0.01


def logistic(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def fit_weights(
    examples: Sequence[Example],
    deltas: Sequence[CounterfactualDelta],
    num_features: int,
    penalties: Penalties,
) -> tuple[float, np.ndarray]:
    """Fit the intercept and non-negative weights by coordinate descent with clipped Newton steps."""
    labels = np.array([row.label for row in examples])
    sample_weights = np.array([row.texts for row in examples], float)
    pair_weights = (
        2 * penalties.counterfactual * np.array([delta.weight for delta in deltas])
    )
    feature_rows = _rows_by_feature([row.features for row in examples], num_features)
    sparse_columns = [np.unique_counts(rows) for rows in feature_rows]
    removals_by_feature = _rows_by_feature(
        [delta.lost for delta in deltas], num_features
    )
    additions_by_feature = _rows_by_feature(
        [delta.gained for delta in deltas], num_features
    )
    intercept, weights, logits, logit_diffs = (
        0.0,
        np.zeros(num_features),
        np.zeros(len(examples)),
        np.zeros(len(deltas)),
    )

    def newton_step(
        rows: np.ndarray | slice,
        values: np.ndarray | int,
        gradient: float,
        hessian: float,
    ) -> float:
        probabilities = logistic(logits[rows])
        gradient += sample_weights[rows] @ (values * (probabilities - labels[rows]))
        hessian += sample_weights[rows] @ (
            values * values * probabilities * (1 - probabilities)
        )
        return min(_MAX_STEP_SIZE, max(-_MAX_STEP_SIZE, -gradient / max(hessian, 1e-9)))

    def update_weight(feature: int) -> None:
        (rows, values), removals, additions = (
            sparse_columns[feature],
            removals_by_feature[feature],
            additions_by_feature[feature],
        )
        gradient = penalties.lasso + 2 * penalties.ridge * weights[feature]
        hessian = 2 * penalties.ridge
        if len(removals) or len(additions):
            gradient += (
                pair_weights[additions] @ logit_diffs[additions]
                - pair_weights[removals] @ logit_diffs[removals]
            )
            hessian += pair_weights[additions].sum() + pair_weights[removals].sum()
        if step := max(newton_step(rows, values, gradient, hessian), -weights[feature]):
            weights[feature] += step
            logits[rows] += step * values
            logit_diffs[additions] += step
            logit_diffs[removals] -= step

    for sweep in range(_ROUNDS * _SWEEPS_PER_ROUND):
        intercept_step = newton_step(
            slice(None), 1, 2 * penalties.ridge * intercept, 2 * penalties.ridge
        )
        intercept += intercept_step
        logits += intercept_step
        for feature in (
            np.flatnonzero(weights)
            if sweep % _SWEEPS_PER_ROUND
            else range(num_features)
        ):
            update_weight(feature)
    return intercept, weights


def _rows_by_feature(
    rows: Sequence[Sequence[int]], num_features: int
) -> list[np.ndarray]:
    feature_ids = np.fromiter(chain.from_iterable(rows), np.int64)
    order = np.argsort(feature_ids, kind="stable")
    row_indices = np.repeat(
        np.arange(len(rows)), np.array([len(row) for row in rows], np.int64)
    )[order]
    return [
        row_indices[start:stop]
        for start, stop in pairwise(
            np.searchsorted(feature_ids[order], np.arange(num_features + 1))
        )
    ]
