"""Tests for top-k vector search against a brute-force reference."""

import math
from itertools import zip_longest

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedpulse.llm import block_max, queries, queries_sql
from feedpulse.llm.block_max import BlockIndex
from feedpulse.llm.search import _replicate_to_tiles, top_k_search
from tests.compare import assert_matches_sql

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_search(rows, query_rows, k):
    def quantize_valid_vectors(vector_rows):
        non_null_rows = (
            (vec_id, v)
            for vec_id, v in vector_rows
            if vec_id is not None and v is not None and None not in v
        )
        return [
            (vec_id, [math.floor(1024 * x) for x in v])
            for vec_id, v in non_null_rows
            if all(map(math.isfinite, v))
        ]

    def saturating_dot_product(left, right):
        return min(
            2**63 - 1,
            max(-(2**63), sum(x * y for x, y in zip_longest(left, right, fillvalue=0))),
        )

    candidates = quantize_valid_vectors(rows)
    expected = []
    for query_id, query in quantize_valid_vectors(query_rows):
        ranked = sorted(
            (-saturating_dot_product(query, vector), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        )
        expected += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return sorted(expected)


def top_k_indices(vectors, query_vectors, k):
    return np.argsort(-query_vectors @ vectors.T, kind="stable")[:, :k].ravel().tolist()


def search(spark, rows, query_rows, k, **options):
    input_dfs = (
        spark.createDataFrame(data, VECTOR_SCHEMA).withColumn("score", F.lit("extra"))
        for data in (rows, query_rows)
    )
    return sorted(map(tuple, top_k_search(*input_dfs, k, **options).collect()))


def test_query_matches_sql(spark, sample_dir):
    assert_matches_sql(
        queries.nearest_vectors(spark, sample_dir),
        queries_sql.NEAREST_VECTORS,
        sample_dir,
    )


@pytest.mark.parametrize("tile_values", [200, 2**21])
def test_handles_ties_and_duplicate_vectors_for_any_tile_size(spark, tile_values):
    generator = np.random.default_rng(8)
    rows = [
        (
            vec_id,
            (generator.integers(-2, 3, 4) / 3).tolist() if vec_id % 3 else [0.5] * 4,
        )
        for vec_id in range(600)
    ]
    assert search(
        spark, rows, rows[::5], 7, tile_values=tile_values
    ) == brute_force_search(rows, rows[::5], 7)


def test_heavily_duplicated_row_is_distributed_across_shards(spark):
    duplicates_df = spark.range(3000, numPartitions=30).selectExpr(
        "7L AS vec_id", "array(0.5d) AS embedding"
    )
    shard_counts = (
        _replicate_to_tiles(duplicates_df, "shard", 10, "batch", 1)
        .groupBy("shard")
        .count()
        .collect()
    )
    assert sum(row_count for _, row_count in shard_counts) == 3000
    assert max(row_count for _, row_count in shard_counts) < 1000


def test_handles_edge_case_vectors(spark):
    edge_case_vectors = [
        None,
        [],
        [None, 1.0],
        [math.nan],
        [math.inf],
        [-math.inf],
        [0.0],
        [1.0],
        [1.0],
        [-0.0001, 2.0, 3.0],
    ]
    large_magnitude_vectors = [
        [2.0**20 + 1 / 1024],
        [1e30, -1e30],
        [1e30, 1e30],
        [-1e30],
    ]
    query_rows = [
        *enumerate(edge_case_vectors + large_magnitude_vectors),
        (None, [1.0]),
    ]
    rows = [*query_rows, query_rows[7]]
    assert search(spark, rows, rows, 20) == brute_force_search(rows, query_rows, 20)
    assert (
        search(spark, [], query_rows, 3)
        == search(spark, rows, [], 3)
        == search(spark, rows[7:8], rows[7:8], 3)
        == []
    )


def test_prunes_most_blocks_for_clustered_vectors():
    generator = np.random.default_rng(9)
    vectors = np.floor(
        generator.normal(0, 100, (40, 32)).repeat(100, axis=0)
        + generator.normal(0, 10, (4000, 32))
    )
    vectors = generator.permutation(vectors)
    index = BlockIndex(np.arange(4000), vectors)
    assert index.search(np.arange(20), vectors[:20], 10)[1].tolist() == top_k_indices(
        vectors, vectors[:20], 10
    )
    assert index.blocks_scored < 20 * 250 / 2


def test_prunes_most_blocks_for_heavily_duplicated_vector():
    vectors = np.floor(np.random.default_rng(10).normal(0, 10, (48_000, 8)))
    vectors[::3] = 100
    index = BlockIndex(np.arange(len(vectors)), vectors)
    assert index.search(np.array([0]), vectors[:1], 10, skip_own=True)[
        1
    ].tolist() == list(range(3, 33, 3))
    assert index.blocks_scored < 1000 / 10


@pytest.mark.parametrize("magnitude", [2, 2**10, 2**12, 2**24, 2**29])
def test_scores_are_exact_for_every_dtype_with_small_buffers(monkeypatch, magnitude):
    monkeypatch.setattr(block_max, "_HELD_BOUNDS", 200)
    monkeypatch.setattr(block_max, "_HELD_HITS", 50)
    vectors = magnitude - np.random.default_rng(11).integers(0, 5, (301, 6))
    hits = BlockIndex(np.arange(301), vectors.astype(float)).search(
        np.arange(40), vectors[:40].astype(float), 20
    )
    assert hits[1].tolist() == top_k_indices(vectors, vectors[:40], 20)
    assert (
        hits[2].tolist() == (vectors[hits[0]] * vectors[hits[1]]).sum(axis=1).tolist()
    )
