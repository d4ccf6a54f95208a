"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from feedpulse.llm import jaccard, queries
from feedpulse.llm.jaccard import TaskSizes, drop_near_duplicates, jaccard_join
from feedpulse.llm.set_index import RankedSet, SetMatcher, SkipIndex
from feedpulse.llm.shingles import SimilarityConfig
from feedpulse.llm.tables import read_documents
from tests.llm.corpora import (
    documents,
    make_near_duplicate,
    edge_case_documents,
    edge_case_rows,
    prose,
    split_words,
)

# Small enough that a few hundred documents need many chunks, several partitions per cluster, and cluster cores.
TINY_TASK_SIZES = TaskSizes(chunk_bytes=30_000, home_tokens=12_000)


def all_pairs_join(rows, config):
    """Compare all ``(doc_id, text)`` rows pairwise and return a Counter of ``(doc_id, n_shingles, component_id, n_links)``."""
    shingle_sets = []
    for _, text in rows:
        words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
        starts = range(max(len(words) - config.width + 1, 1) if words else 0)
        shingle_sets.append(
            {hash(tuple(words[start : start + config.width])) for start in starts}
        )
    components = [{i} for i in range(len(rows))]
    link_counts = Counter()
    for i, left in enumerate(shingle_sets):
        for j, right in enumerate(shingle_sets[:i]):
            if left and 100 * min(len(left), len(right)) >= config.percent * max(
                len(left), len(right)
            ):
                if 100 * (overlap := len(left & right)) >= config.percent * (
                    len(left) + len(right) - overlap
                ):
                    link_counts.update([i, j])
                    if components[i] is not components[j]:
                        for member in (merged := components[i] | components[j]):
                            components[member] = merged
    component_ids = [
        min((rows[i][0] for i in component if rows[i][0] is not None), default=None)
        for component in components
    ]
    return Counter(
        (rows[i][0], len(shingle_sets[i]), component_ids[i], link_counts[i])
        for i in range(len(rows))
    )


def overlapping_texts():
    """Generate a large near-duplicate cluster, a chain of successive edits, exact duplicates and texts sharing a long passage."""
    generator = random.Random(4)
    original = prose(generator, 200)
    passage = prose(generator, 100)
    chain = [prose(generator, 120)]
    for _ in range(60):
        chain.append(make_near_duplicate(generator, chain[-1], 1))
    texts = [
        *(
            make_near_duplicate(generator, original, generator.randint(0, 9))
            for _ in range(260)
        ),
        *(f"{passage} {prose(generator, generator.randint(0, 25))}" for _ in range(80)),
        *(" ".join(original.split()[:length]) for length in range(100, 200, 5)),
        *(prose(generator, generator.randint(1, 50)) for _ in range(40)),
        *chain,
        *["Same Few Words", "same  few\nwords"] * 10,
    ]
    generator.shuffle(texts)
    return texts


def test_query_matches_all_pairs_join_on_sample_data(spark, sample_dir):
    rows = read_documents(spark, sample_dir).select("doc_id", "text").collect()
    actual = queries.jaccard_components(spark, sample_dir).collect()
    assert Counter(map(tuple, actual)) == all_pairs_join(rows, SimilarityConfig(4, 85))


@pytest.mark.parametrize(
    "likeness, sizes",
    [
        (SimilarityConfig(4, 85), TINY_TASK_SIZES),
        (SimilarityConfig(2, 60), TaskSizes()),
    ],
)
def test_components_and_link_counts_do_not_depend_on_task_sizes(spark, likeness, sizes):
    texts = overlapping_texts()
    actual = jaccard_join(documents(spark, texts), likeness, sizes).collect()
    assert Counter(map(tuple, actual)) == all_pairs_join(
        list(enumerate(texts)), likeness
    )


def test_deduplication_keeps_one_document_per_component(spark, as_if_huge):
    texts = overlapping_texts()
    deduplicated = drop_near_duplicates(
        documents(spark, texts), sizes=TINY_TASK_SIZES
    ).collect()
    component_ids = {
        component_id
        for _, _, component_id, _ in all_pairs_join(
            list(enumerate(texts)), SimilarityConfig()
        )
    }
    assert sorted(row.doc_id for row in deduplicated) == sorted(component_ids)


def test_near_duplicates_in_large_cluster_are_not_replicated_across_partitions(
    spark, monkeypatch
):
    replica_counts = []
    original_compare = jaccard._compare

    def compare_spy(assignments_df, config):
        replica_counts.append(assignments_df.filter("is_guest").count())
        return original_compare(assignments_df, config)

    monkeypatch.setattr(jaccard, "_compare", compare_spy)
    original = prose(random.Random(5), 300)
    result_df = jaccard_join(
        documents(spark, [f"{original} copy{i}" for i in range(400)]),
        sizes=TINY_TASK_SIZES,
    )
    assert {(row.component_id, row.n_links) for row in result_df.collect()} == {
        (0, 399)
    }
    assert replica_counts == [0]


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    # With unigram shingles, the first pair has a Jaccard similarity of exactly 80% and the second is just below it.
    boundary_rows = [
        (90, "a b c d"),
        (91, "a b c d e"),
        (92, "p q r"),
        (93, "p q r s"),
        (None, "A B C D"),
    ]
    docs = edge_case_documents(spark).unionByName(
        spark.createDataFrame(boundary_rows, "doc_id bigint, text string"), True
    )
    rows = [row[:2] for row in edge_case_rows()] + boundary_rows
    assert Counter(
        map(tuple, jaccard_join(docs, SimilarityConfig(1, 80)).collect())
    ) == all_pairs_join(rows, SimilarityConfig(1, 80))

    deduplicated_df = drop_near_duplicates(docs, SimilarityConfig(1, 80))
    assert deduplicated_df.columns == docs.columns
    assert Counter(
        (row.doc_id, row.text) for row in deduplicated_df.collect()
    ) == Counter(set(rows) - {boundary_rows[1], boundary_rows[4]})


def test_empty_input_returns_no_components(spark):
    assert jaccard_join(documents(spark, [])).collect() == []


@pytest.mark.parametrize("percent", [30, 70, 90, 100])
def test_matcher_and_index_have_no_false_negatives(percent):
    generator = np.random.default_rng(percent)
    config = SimilarityConfig(1, percent)

    def make_random_set():
        tokens = np.flatnonzero(
            (np.arange(60) < generator.choice([20, 40])) ^ (generator.random(60) < 0.03)
        )
        return RankedSet(
            len(tokens) + int(generator.integers(2)) * (percent < 100), tokens
        )

    indexed_sets = [make_random_set() for _ in range(150)]
    matcher = SetMatcher(indexed_sets, config)
    index = SkipIndex(indexed_sets, config)
    for probe in (make_random_set() for _ in range(100)):
        overlaps = [
            len(set(probe.tokens.tolist()) & set(indexed_set.tokens.tolist()))
            for indexed_set in indexed_sets
        ]
        expected = [
            i
            for i, overlap in enumerate(overlaps)
            if 100 * overlap >= percent * (probe.size + indexed_sets[i].size - overlap)
        ]
        assert matcher.matches(probe).tolist() == expected
        assert set(expected) <= set(index.candidates(probe))


def test_index_prunes_block_entries_by_token_position():
    # All sets have ten shingles and share token 0. The last has it at position 2, capping the overlap at 8 of the 9 required.
    indexed_sets = [RankedSet(10, np.arange(length)) for length in (10, 9, 8)]
    assert SkipIndex(indexed_sets, SimilarityConfig(1, 80)).candidates(
        indexed_sets[0]
    ).tolist() == [0, 1]


def test_highly_similar_probe_skips_index_lookup(monkeypatch):
    indexed_sets = [
        RankedSet(99, np.delete(np.arange(100), missing_token))
        for missing_token in range(50)
    ]
    matcher = SetMatcher(indexed_sets, SimilarityConfig(1, 90))
    assert len(matcher.matches(RankedSet(100, np.arange(100)))) == 50
    monkeypatch.delattr(SkipIndex, "candidates")
    assert matcher.matches(RankedSet(90, np.arange(10, 100))).tolist() == list(
        range(10)
    )
