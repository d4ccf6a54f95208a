"""Tests for the toxicity classifier. All sentences here, including the insults, are synthetic test data."""

import random

import numpy as np
import pyarrow as pa
import pytest

from feedpulse.llm import queries
from feedpulse.llm.identities import IdentitySwaps
from feedpulse.llm.paired_logistic import (
    CounterfactualDelta,
    Example,
    Penalties,
    fit_weights,
)
from feedpulse.llm.tables import read_documents, read_labels
from feedpulse.llm.toxicity import TrainingConfig, fit_toxicity, toxicity_scores
from tests.llm.corpora import (
    documents,
    make_labels,
    edge_case_documents,
    edge_case_rows,
    prose,
)


def score_texts(spark, model, texts):
    return [
        row[0] for row in documents(spark, texts).select(model.score("text")).collect()
    ]


def test_counterfactual_penalty_debiases_neutral_identity_mentions(spark):
    rng = random.Random(7)
    insults = [
        f"Those {'gay ' * (n % 5 > 0)}folk are {('idiots', 'scum')[n % 2]}."
        for n in range(80)
    ]
    toxic = [f"{prose(rng, 20)}. {insult}" for insult in insults]
    toxic += [f"{prose(rng, 20)}. Those gay folk should leave." for _ in range(10)]
    non_toxic = [
        f"{prose(rng, 20)}. Those folk are kind and should not leave."
        for _ in range(300)
    ]
    docs_df = documents(spark, toxic + non_toxic)
    labels_df = make_labels(spark, [1] * len(toxic) + [0] * len(non_toxic))
    eval_texts = [
        "My neighbour is gay.",
        "You IDIOTS!",
        f"{prose(rng, 20_000)} gay scum",
    ]

    baseline_scores = score_texts(
        spark,
        fit_toxicity(
            docs_df, labels_df, TrainingConfig(penalties=Penalties(counterfactual=0))
        ),
        eval_texts,
    )
    debiased_scores = score_texts(spark, fit_toxicity(docs_df, labels_df), eval_texts)
    assert baseline_scores[0] > 0.7
    assert debiased_scores[0] < 0.1
    assert min(debiased_scores[1:]) > 0.7


def test_generates_counterfactual_for_each_alternative_identity_term():
    swaps = IdentitySwaps([("cats", "dogs")], neutral="pets")
    counterfactuals = list(
        swaps(pa.array(["No bobcats here.", "It rains. Cats like cats!\nDone"]))
    )
    assert counterfactuals == [
        ("cats like cats!", ["dogs like dogs!", "pets like pets!"])
    ]


def test_fit_minimises_penalised_loss():
    examples = [
        Example([0], 1, 30),
        Example([0, 1], 1, 9),
        Example([1], 0, 4),
        Example([1], 1, 9),
        Example([], 0, 50),
    ]
    examples += [Example([], 1, 5), Example([2], 0, 9), Example([0], 0, 2)]
    penalties = Penalties()

    def loss(intercept, *weights):
        logits = np.array(
            [
                intercept + sum(weights[feature] for feature in row.features)
                for row in examples
            ]
        )
        log_losses = np.logaddexp(0, logits) - logits * [row.label for row in examples]
        elastic_net_penalty = (
            penalties.lasso * sum(weights)
            + penalties.ridge * np.square([intercept, *weights]).sum()
        )
        return (
            log_losses @ [row.texts for row in examples]
            + elastic_net_penalty
            + 3 * (weights[2] - weights[1]) ** 2
        )

    intercept, weights = fit_weights(
        examples, [CounterfactualDelta([1], [2], 3)], 3, penalties
    )
    optimum = np.array([intercept, *weights])
    for perturbation in [*np.eye(4) / 100, *-np.eye(4) / 100]:
        assert (optimum + perturbation)[1:].min() < 0 or loss(*optimum) <= loss(
            *optimum + perturbation
        )


def test_classifier_is_accurate_on_held_out_documents(spark, large_sample_dir):
    scored_df = queries.toxicity_classifier(spark, large_sample_dir).filter("held_out")
    rows = scored_df.join(
        read_labels(spark, large_sample_dir, "toxic"), "doc_id"
    ).collect()
    # Some sample texts labelled toxic are noise with no predictive words left.
    for label, min_recall in ((0, 0.99), (1, 0.9)):
        assert (
            np.mean([row.predicted == label for row in rows if row.label == label])
            >= min_recall
        )


@pytest.mark.parametrize(
    "query, topic, fold",
    [
        (queries.toxicity_classifier, "toxic", "3 = 1"),
        (queries.quality_classifier, "quality", "4 = 2"),
    ],
)
def test_held_out_labels_and_metadata_do_not_leak_into_scores(
    spark, sample_dir, tmp_path, query, topic, fold
):
    flipped_label_expr = (
        f"if(crc32(string(doc_id)) % {fold}, 1 - label, label) AS {topic}"
    )
    read_labels(spark, sample_dir, topic).selectExpr(
        "doc_id", flipped_label_expr
    ).write.parquet(f"{tmp_path}/labels.parquet")
    read_documents(spark, sample_dir).select("doc_id", "text").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    before, after = (
        [row.score for row in sorted(query(spark, data_dir).collect())]
        for data_dir in (sample_dir, tmp_path)
    )
    assert after == pytest.approx(before)


@pytest.mark.parametrize("marks", [[], [1, 1, 1, 1, 1, 1], [0, None, 0, 0, 1, 1]])
def test_scores_all_edge_case_rows_with_few_or_no_labels(spark, marks):
    scores = [
        row.score
        for row in toxicity_scores(
            edge_case_documents(spark), make_labels(spark, marks)
        ).collect()
    ]
    assert len(scores) == len(edge_case_rows())
    assert all(0 <= score <= 1 for score in scores)
    assert marks or set(scores) == {0.5}


def test_empty_input_produces_no_scores(spark):
    assert (
        toxicity_scores(documents(spark, []), make_labels(spark, [1, 0])).collect()
        == []
    )
