"""A toxicity classifier trained not to flag text merely for mentioning an identity group.

The model is a logistic regression on word and stem features with counterfactual logit pairing (Garg et al., 2019):
identity terms in the labelled sentences are swapped, and any change in score is penalised.
Weights are non-negative, so padding toxic content with benign text cannot lower its score.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import batched, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedpulse.llm.arrays import to_list_array, lengths_to_offsets, spans
from feedpulse.llm.identities import IdentitySwaps
from feedpulse.llm.paired_logistic import (
    CounterfactualDelta,
    Example,
    Penalties,
    fit_weights,
    logistic,
)
from feedpulse.llm.tables import resolve_labels
from feedpulse.llm.words import TokenizedTexts
from feedpulse.llm.workers import (
    SLICE_BYTES,
    apply_sliced,
    ship_package,
    slice_bounds,
    sanitize_text,
)
from feedpulse.scratch import materialize_to_parquet

# Word prefixes of these lengths are also features, which covers inflections not seen in training.
_STEM_LENGTHS = (3, 4, 5, 6, 7, 8)

# Cap each feature's count per text: a few repeats are informative, but high counts only reflect document length.
_MAX_TERM_FREQUENCY = 3

_DELTA_SCHEMA = pa.schema(
    {
        "lost": pa.list_(pa.int32()),
        "gained": pa.list_(pa.int32()),
        "variants": pa.int32(),
    }
)


@dataclass(frozen=True)
class TrainingConfig:
    """Training uses up to ``max_documents`` labelled documents, sampled by id hash, and ``max_features`` features."""

    max_documents: int = 30_000
    max_features: int = 2048
    penalties: Penalties = Penalties()
    swaps: IdentitySwaps = IdentitySwaps()


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model with a weight for each predictive word or stem. Stems have a trailing hyphen."""

    intercept: float
    weights: dict[str, float]

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is toxic. Null and empty texts get the minimum score."""
        return apply_sliced(self._probabilities, sanitize_text(text), "double")

    def _probabilities(self, texts: pa.Array) -> pa.Array:
        text_indices, feature_ids, _ = _find_feature_occurrences(
            texts, pa.array(list(self.weights), pa.string())
        )
        weight_sums = np.bincount(
            text_indices, np.array(list(self.weights.values()))[feature_ids], len(texts)
        )
        return pa.array(logistic(self.intercept + weight_sums))


def toxicity_scores(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Train on ``labels`` (``doc_id``, ``label``) and return ``doc_id`` and a ``score`` from 0 to 1 for each row.

    Scores depend only on the text, so duplicate texts get the same score. With no labels, every score is 0.5.
    Other columns are ignored.
    """
    return docs.select(
        "doc_id", fit_toxicity(docs, labels, training).score("text").alias("score")
    )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Select features and count the sample's distinct feature lists in Spark, then fit the model on the driver."""
    ship_package(docs.sparkSession)
    train_labels = resolve_labels(labels).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    train_labels = F.broadcast(
        train_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
            training.max_documents
        )
    )
    grouped_texts = (
        docs.select("doc_id", "text")
        .join(train_labels, "doc_id")
        .groupBy("doc_id", "label")
    )
    sample = materialize_to_parquet(
        grouped_texts.agg(sanitize_text(F.min("text")).alias("text")), "toxicity-sample"
    )
    feature_names = _select_features(sample, training.max_features)
    feature_vocab = pa.array(feature_names, pa.string())

    def extract_features(
        texts: pa.Array, labels: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            {"features": _build_feature_lists(texts, feature_vocab), "label": labels}
        )

    def compute_deltas(texts: pa.Array, _: np.ndarray) -> Iterator[pa.RecordBatch]:
        for sentences in batched(training.swaps(texts), 1000):
            yield pa.RecordBatch.from_pylist(
                list(_changes(sentences, feature_vocab)), _DELTA_SCHEMA
            )

    examples = _collect_row_counts(
        _map_sample(sample, extract_features, "features array<int>, label int")
    )
    delta_counts = _collect_row_counts(
        _map_sample(
            sample, compute_deltas, "lost array<int>, gained array<int>, variants int"
        )
    )
    # Weight a sentence's counterfactuals so that together they count as one labelled example.
    deltas = [
        CounterfactualDelta(removed, added, count / num_variants)
        for removed, added, num_variants, count in delta_counts
    ]
    intercept, weights = fit_weights(
        [Example(*row) for row in examples],
        deltas,
        len(feature_names),
        training.penalties,
    )
    return ToxicityModel(
        intercept,
        {name: float(weight) for name, weight in zip(feature_names, weights) if weight},
    )


def _select_features(sample: DataFrame, max_features: int) -> list[str]:
    """Select features at least twice as frequent in toxic texts as in non-toxic texts, most predictive first."""

    def count_features(texts: pa.Array, labels: np.ndarray) -> Iterator[pa.RecordBatch]:
        text_indices, feature_ids, feature_names = _find_feature_occurrences(
            texts, uses=1
        )
        toxic_counts, clean_counts = (
            np.bincount(
                feature_ids[labels[text_indices] == label], minlength=len(feature_names)
            )
            for label in (1, 0)
        )
        yield pa.record_batch(
            {"name": feature_names, "toxic": toxic_counts, "clean": clean_counts}
        )

    num_toxic, num_clean = sample.selectExpr(
        "count_if(label = 1)", "count_if(label = 0)"
    ).first()
    lift = (F.col("toxic") / max(num_toxic, 1)) / (
        (F.col("clean") + 0.5) / (num_clean + 1)
    )
    top_features = (
        _map_sample(sample, count_features, "name string, toxic bigint, clean bigint")
        .groupBy("name")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .filter((F.col("toxic") >= 2) & (lift >= 2))
        .orderBy((F.col("toxic") * F.log(lift)).desc(), "name")
        .limit(max_features)
    )
    return [row.name for row in top_features.collect()]


def _map_sample(
    sample: DataFrame,
    func: Callable[[pa.Array, np.ndarray], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    def map_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].cast(pa.string())
            labels = batch["label"].to_numpy()
            for start, stop in slice_bounds(
                pc.binary_length(texts).to_numpy(), SLICE_BYTES
            ):
                yield from func(texts[start:stop], labels[start:stop])

    return sample.mapInArrow(map_slices, schema)


def _collect_row_counts(df: DataFrame) -> list[tuple]:
    """Collect the distinct rows and their counts, sorted so that the order is independent of partitioning."""
    return sorted(map(tuple, df.groupBy(*df.columns).count().collect()))


def _changes(
    sentences: tuple[tuple[str, list[str]], ...], feature_vocab: pa.Array
) -> Iterator[dict]:
    """Yield the ``feature_vocab`` features that each counterfactual removes and adds, skipping empty deltas."""
    texts = pa.array(
        [text for original, variants in sentences for text in (original, *variants)],
        pa.string(),
    )
    feature_sets = map(set, _build_feature_lists(texts, feature_vocab).to_pylist())
    for _, variants in sentences:
        before = next(feature_sets)
        for after in islice(feature_sets, len(variants)):
            if after != before:
                yield {
                    "lost": sorted(before - after),
                    "gained": sorted(after - before),
                    "variants": len(variants),
                }


def _build_feature_lists(texts: pa.Array, feature_vocab: pa.Array) -> pa.ListArray:
    text_indices, feature_ids, _ = _find_feature_occurrences(texts, feature_vocab)
    return to_list_array(
        feature_ids.astype(np.int32),
        np.searchsorted(text_indices, np.arange(len(texts) + 1)),
    )


def _find_feature_occurrences(
    texts: pa.Array,
    feature_vocab: pa.Array | None = None,
    uses: int = _MAX_TERM_FREQUENCY,
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return the text index and feature id of each occurrence, plus the feature vocabulary.

    Each (text, feature) pair appears at most ``uses`` times. ``feature_vocab`` defaults to all features in ``texts``.
    """
    words = TokenizedTexts.of(texts)
    vocab_indices, feature_names = _extract_vocabulary_features(words.vocabulary)
    feature_vocab = pc.unique(feature_names) if feature_vocab is None else feature_vocab
    feature_ids = pc.index_in(feature_names, feature_vocab).fill_null(-1).to_numpy()
    vocab_indices = vocab_indices[feature_ids >= 0]
    feature_ids = feature_ids[feature_ids >= 0]
    feature_ids = feature_ids[np.argsort(vocab_indices, kind="stable")]
    counts = np.bincount(vocab_indices, minlength=len(words.vocabulary))
    has_features = counts[words.codes] > 0
    codes = words.codes[has_features]
    offsets = lengths_to_offsets(counts)
    text_indices = np.repeat(words.owners[has_features], counts[codes])
    pairs = np.sort(
        text_indices << 32 | feature_ids[spans(offsets[codes], offsets[codes + 1])]
    )
    pairs = np.concatenate([pairs[:uses], pairs[uses:][pairs[uses:] != pairs[:-uses]]])
    return pairs >> 32, pairs & 0xFFFFFFFF, feature_vocab


def _extract_vocabulary_features(vocabulary: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Extract lowercased terms and their stems, returning each feature's source vocabulary index and name."""
    term_lists = pc.split_pattern_regex(pc.utf8_lower(vocabulary), r"[^\pL\pM\pN]+")
    terms = term_lists.flatten()
    parent_indices = pc.list_parent_indices(term_lists).to_numpy()
    lengths = pc.utf8_length(terms).to_numpy()
    vocab_indices = [parent_indices[lengths > 0]]
    feature_names = [terms.filter(lengths > 0)]
    for length in _STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(terms.filter(lengths > length), 0, length)
        vocab_indices.append(parent_indices[lengths > length])
        feature_names.append(pc.binary_join_element_wise(stems, "", "-"))
    return np.concatenate(vocab_indices), pa.concat_arrays(feature_names)
