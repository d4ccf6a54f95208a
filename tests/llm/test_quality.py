"""Tests for text statistics, risk-controlled quality rules and the quadratic discriminant classifier."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedpulse.llm import queries
from feedpulse.llm.quality_classifier import (
    Shrinkage,
    document_features,
    fit_discriminant,
    quality_scores,
)
from feedpulse.llm.quality_rules import (
    FalseRejectionBound,
    calibrate_cutoffs,
    filter_by_quality,
    compute_document_statistics,
    quality_verdicts,
)
from feedpulse.llm.tables import read_documents, read_labels
from feedpulse.llm.text_statistics import count_statistics
from feedpulse.operators.joins import DEFAULT_BROADCAST_BYTES, BROADCAST_THRESHOLD_KEY
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    junk,
    make_labels,
    edge_case_documents,
    edge_case_rows,
    prose,
    split_words,
)

BASE_FEATURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def base_statistics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return [
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    ]


def labelled_corpus(seed, num_docs):
    generator = random.Random(seed)
    labels = [int(generator.random() < 0.8) for _ in range(num_docs)]
    return [
        (prose if label else junk)(generator, generator.randint(40, 120))
        for label in labels
    ], labels


@settings(deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(["a ", "a ", "b ", "\n", "\r", "é#", " ", "a a a a "])
        ).map("".join)
    )
)
def test_statistics_match_reference_implementation(texts):
    texts = [*texts, *EDGE_CASE_TEXTS[1:-1]]
    counts = count_statistics(pa.array(["sliced away", *texts])[1:])
    assert np.column_stack([counts[name] for name in BASE_FEATURES]).tolist() == list(
        map(base_statistics, texts)
    )


def test_rules_query_matches_base_rule_definition(spark, sample_dir):
    texts = dict(read_documents(spark, sample_dir).select("doc_id", "text").collect())
    rows = queries.quality_rules(spark, sample_dir).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert [row[name] for name in BASE_FEATURES] == base_statistics(
            texts[row.doc_id]
        )
        assert row.base_failed == (
            row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words
        )
        assert row.kept == (not row.base_failed and not row.broken_rules)


def test_cutoffs_filter_unlabelled_documents_within_false_rejection_bound(spark):
    texts, labels = labelled_corpus(1, 2400)
    verdicts_df = quality_verdicts(
        documents(spark, texts), make_labels(spark, labels[:1200])
    ).filter("doc_id >= 1200")
    confusion_matrix = Counter(
        (labels[row.doc_id], row.kept) for row in verdicts_df.collect()
    )
    assert confusion_matrix[1, False] <= 0.05 * (
        confusion_matrix[1, False] + confusion_matrix[1, True]
    )
    assert confusion_matrix[0, True] <= 0.02 * confusion_matrix[0, False]


def test_filter_matches_verdicts_with_and_without_broadcast(spark, configure):
    texts, labels = labelled_corpus(5, 600)
    docs = documents(spark, texts)
    labels_df = make_labels(spark, labels[:300])
    verdicts = quality_verdicts(docs, labels_df).collect()
    assert any(
        row.broken_rules and not row.base_failed
        for row in verdicts
        if row.doc_id >= 300
    )
    for broadcast_threshold in (DEFAULT_BROADCAST_BYTES, -1):
        configure(BROADCAST_THRESHOLD_KEY, broadcast_threshold)
        filtered = filter_by_quality(docs, labels_df).collect()
        assert sorted(row.doc_id for row in filtered) == sorted(
            row.doc_id for row in verdicts if row.kept
        )


def test_stratum_calibration_uses_exact_binomial_test_at_corrected_significance_level(
    spark,
):
    texts, labels = labelled_corpus(2, 330)
    stats_df = compute_document_statistics(documents(spark, texts), "lang").checkpoint()
    labels_df = make_labels(spark, labels)
    (calibration,) = calibrate_cutoffs(
        stats_df.filter("doc_id < 300"), labels_df
    ).collect()
    tail_terms = [
        math.comb(calibration.good, k) * 0.05**k * 0.95 ** (calibration.good - k)
        for k in range(calibration.good_rejected + 1)
    ]
    assert calibration.p_value == pytest.approx(sum(tail_terms))

    # Even cutoffs with no false rejections have p = 0.95**good: significant for one stratum, but not after correcting for three.
    strict_bound = FalseRejectionBound(confidence=1 - 2 * 0.95**calibration.good)
    three_strata_df = stats_df.selectExpr(
        "* EXCEPT (stratum)", "if(doc_id < 300, 'large', string(doc_id % 2)) AS stratum"
    )
    assert [
        row.stratum for row in calibrate_cutoffs(three_strata_df, labels_df).collect()
    ] == ["large"]
    assert calibrate_cutoffs(three_strata_df, labels_df, strict_bound).isEmpty()


def test_applies_only_base_rule_without_valid_labels(spark, as_if_huge):
    docs = edge_case_documents(spark)
    invalid_labels_df = spark.createDataFrame(
        [(50, 1), (50, 0), (None, 1), (1, None), (2, 7)], "doc_id bigint, label int"
    )
    expected = Counter(
        row[0] for row in edge_case_rows() if len(split_words(row[1])) >= 20
    )
    filtered_df = filter_by_quality(docs, invalid_labels_df)
    assert filtered_df.columns == docs.columns
    assert Counter(row.doc_id for row in filtered_df.collect()) == expected
    assert (
        Counter(
            row.doc_id
            for row in quality_verdicts(docs, invalid_labels_df)
            .filter("kept")
            .collect()
        )
        == expected
    )


def test_empty_input_returns_no_verdicts_or_scores(spark):
    for operator in (quality_verdicts, quality_scores):
        assert operator(documents(spark, []), make_labels(spark, [])).collect() == []


def test_scores_match_gaussian_posterior_with_covariance_shrinkage(spark):
    generator = random.Random(3)
    labels = [i % 2 for i in range(200)]
    texts = [
        prose(generator, generator.randint(10, 40 + 40 * label)) for label in labels
    ]
    features_df = document_features(documents(spark, texts))
    model = fit_discriminant(
        features_df, make_labels(spark, labels), Shrinkage(pooled=0.3, spherical=0.2)
    )

    feature_matrix = np.array([row.features for row in sorted(features_df.collect())])
    class_samples = [feature_matrix[0::2], feature_matrix[1::2]]
    class_covariances = [np.cov(samples.T, bias=True) for samples in class_samples]
    densities = []
    for samples, covariance in zip(class_samples, class_covariances):
        blended_cov = 0.7 * covariance + 0.3 * np.mean(class_covariances, axis=0)
        shrunk_cov = 0.8 * blended_cov + (
            0.2 * blended_cov.diagonal().mean() + 1e-4
        ) * np.eye(len(blended_cov))
        deviations = feature_matrix - samples.mean(axis=0)
        squared_distances = np.einsum(
            "ni,ij,nj->n", deviations, np.linalg.inv(shrunk_cov), deviations
        )
        densities.append(
            np.exp(-squared_distances / 2) / np.sqrt(np.linalg.det(shrunk_cov))
        )
    scores = [row.score for row in sorted(model.score(features_df).collect())]
    assert scores == pytest.approx(densities[1] / sum(densities), abs=1e-6)


def test_classifier_is_accurate_on_held_out_documents(spark, sample_dir):
    scored_df = queries.quality_classifier(spark, sample_dir).filter("held_out")
    rows = scored_df.join(read_labels(spark, sample_dir, "quality"), "doc_id").collect()
    for label in (0, 1):
        assert (
            np.mean([row.predicted == label for row in rows if row.label == label])
            >= 0.9
        )


@pytest.mark.parametrize(
    "marks, constant", [([], 0.5), ([1, 1], 0.75), ([0, 1, None], None)]
)
def test_scores_all_edge_case_rows_with_few_or_no_labels(spark, marks, constant):
    scores = [
        row.score
        for row in quality_scores(
            edge_case_documents(spark), make_labels(spark, marks)
        ).collect()
    ]
    assert len(scores) == len(edge_case_rows())
    assert all(0 <= score <= 1 for score in scores)
    assert constant is None or scores == pytest.approx([constant] * len(scores))
