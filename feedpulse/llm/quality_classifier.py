"""Quality scoring by regularised quadratic discriminant analysis (Friedman, 1989) on text statistics."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.llm.arrays import to_list_array
from feedpulse.llm.tables import resolve_labels
from feedpulse.llm.text_statistics import count_statistics
from feedpulse.llm.workers import apply_sliced, sanitize_text
from feedpulse.scratch import materialize_to_parquet

# (numerator, denominator) pairs. An arcsine square root transform stabilises the variance of each ratio.
_RATIO_FEATURES = (
    ("n_symbols", "word_chars"),
    ("n_stutters", "n_words"),
    ("n_letter_words", "n_words"),
    ("n_upper_words", "n_words"),
    ("n_short_words", "n_words"),
    ("n_sentences", "n_words"),
    ("n_lines", "n_words"),
    ("n_words", "word_chars"),
)
# The ratio features plus one inverse-length feature.
DIMENSIONS = len(_RATIO_FEATURES) + 1

# Additive smoothing equivalent to ten words of ordinary prose. Applied to every text with at least one word,
# so that very short texts do not get extreme ratios by chance.
_PSEUDO_COUNTS = dict(
    n_words=10,
    word_chars=50,
    n_letter_words=10,
    n_short_words=4,
    n_sentences=0.8,
    n_lines=0.3,
)

# Added to every variance, so that a feature that is constant in training cannot dominate the score.
_VARIANCE_FLOOR = 1e-4


@dataclass(frozen=True)
class Shrinkage:
    """Weights for shrinking each class covariance towards the pooled covariance, then towards a scaled identity."""

    pooled: float = 0.2
    spherical: float = 0.1

    def __post_init__(self) -> None:
        if not (0 <= self.pooled <= 1 and 0 <= self.spherical <= 1):
            raise ValueError("shrinkage must lie between 0 and 1")

    def apply(self, class_cov: np.ndarray, pooled_cov: np.ndarray) -> np.ndarray:
        blended_cov = (1 - self.pooled) * class_cov + self.pooled * pooled_cov
        ridge = (
            self.spherical * np.trace(blended_cov) / len(blended_cov) + _VARIANCE_FLOOR
        )
        return (1 - self.spherical) * blended_cov + ridge * np.eye(len(blended_cov))


class Gaussian:
    """A multivariate normal distribution. The covariance is factored once, so a density costs one matrix product."""

    def __init__(self, mean: np.ndarray, covariance: np.ndarray) -> None:
        cholesky_factor = np.linalg.cholesky(covariance)
        self.mean = mean
        self.inverse_factor = np.linalg.inv(cholesky_factor)
        self.half_log_determinant = np.log(np.diag(cholesky_factor)).sum()

    def log_density(self, points: np.ndarray) -> np.ndarray:
        """Return the log density of each point, up to a constant that depends only on the number of dimensions."""
        squared_mahalanobis = np.square(
            (points - self.mean) @ self.inverse_factor.T
        ).sum(axis=1)
        return -squared_mahalanobis / 2 - self.half_log_determinant


@dataclass(frozen=True)
class Discriminant:
    """A fitted model: the two class-conditional distributions and the prior log odds of the good class."""

    bad: Gaussian
    good: Gaussian
    prior_log_odds: float

    def score(self, features: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score``, the probability of being good, for rows of :func:`document_features`."""
        return features.select(
            "doc_id",
            apply_sliced(self._posterior, F.col("features"), "double").alias("score"),
        )

    def _posterior(self, features: pa.ListArray) -> pa.Array:
        points = features.flatten().to_numpy().reshape(len(features), -1)
        log_odds = (
            self.prior_log_odds
            + self.good.log_density(points)
            - self.bad.log_density(points)
        )
        return pa.array(np.exp(-np.logaddexp(0, -log_odds)))


def quality_scores(
    docs: DataFrame, labels: DataFrame, shrinkage: Shrinkage = Shrinkage()
) -> DataFrame:
    """Train on all ``labels`` (``doc_id``, ``label``) and return each row's ``doc_id`` with a ``score`` from 0 to 1.

    Scores depend only on the text, so duplicate texts get the same score; null text is treated as empty.
    Unless both classes have labels, every text gets the smoothed fraction of good labels (0.5 with no labels).
    Other columns are ignored.
    """
    features = materialize_to_parquet(document_features(docs), "quality-features")
    return fit_discriminant(features, labels, shrinkage).score(features)


def document_features(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``features``, the transformed statistics of each document's full text."""
    return docs.select(
        "doc_id",
        apply_sliced(_extract_features, sanitize_text("text"), "array<double>").alias(
            "features"
        ),
    )


def fit_discriminant(
    features: DataFrame, labels: DataFrame, shrinkage: Shrinkage = Shrinkage()
) -> Discriminant:
    """Fit on all labelled rows. Moments are aggregated in Spark, so the driver collects only one row per class."""
    index_pairs = list(combinations_with_replacement(range(DIMENSIONS), 2))
    means_sql = ", ".join(f"avg(features[{i}])" for i in range(DIMENSIONS))
    products_sql = ", ".join(
        f"sum(features[{i}] * features[{j}])" for i, j in index_pairs
    )
    class_stats = sorted(
        features.join(resolve_labels(labels), "doc_id")
        .groupBy("label")
        .agg(
            F.count("*").alias("size"),
            F.expr(f"array({means_sql}) AS mean"),
            F.expr(f"array({products_sql}) AS products"),
        )
        .collect()
    )
    class_counts = {row.label: row.size for row in class_stats}
    prior_log_odds = np.log((class_counts.get(1, 0) + 1) / (class_counts.get(0, 0) + 1))
    if len(class_stats) < 2:
        standard_normal = Gaussian(np.zeros(DIMENSIONS), np.eye(DIMENSIONS))
        return Discriminant(standard_normal, standard_normal, prior_log_odds)

    rows, columns = zip(*index_pairs)
    covariances = np.zeros((2, DIMENSIONS, DIMENSIONS))
    for covariance, row in zip(covariances, class_stats):
        covariance[rows, columns] = covariance[columns, rows] = (
            np.array(row.products) / row.size
        )
        covariance -= np.outer(row.mean, row.mean)
    pooled_cov = np.average(
        covariances, axis=0, weights=[class_counts[0], class_counts[1]]
    )
    bad, good = (
        Gaussian(np.array(row.mean), shrinkage.apply(cov, pooled_cov))
        for row, cov in zip(class_stats, covariances)
    )
    return Discriminant(bad, good, prior_log_odds)


def _extract_features(texts: pa.Array) -> pa.ListArray:
    stats = count_statistics(texts)
    smoothed = {
        name: counts + _PSEUDO_COUNTS.get(name, 0) * (stats["n_words"] > 0)
        for name, counts in stats.items()
    }
    ratios = [
        smoothed[numerator] / np.maximum(smoothed[denominator], 1)
        for numerator, denominator in _RATIO_FEATURES
    ]
    features = np.arcsin(
        np.sqrt(np.column_stack([*ratios, 1 / (smoothed["n_words"] + 1)]))
    )
    return to_list_array(features.ravel(), DIMENSIONS * np.arange(len(texts) + 1))
