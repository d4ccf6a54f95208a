"""Exact top-k search by inner product, for any number of queries against any number of vectors.

Vectors are partitioned into shards and queries into batches, both of bounded size. Each (shard, batch) tile is
searched with :mod:`~feedpulse.llm.block_max`, and the per-shard top-k results are merged. Nothing is broadcast.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.functions.hashing import row_salt
from feedpulse.llm.block_max import BlockIndex
from feedpulse.llm.workers import ship_package
from feedpulse.operators.ordering import get_top_n_per_group

# Approximate maximum number of vector components per shard or query batch.
TILE_VALUES = 2**21

# Shards are not split below this size just to increase parallelism.
_MIN_SHARD_ROWS = 2048


def top_k_search(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    *,
    scale: float = 1024,
    skip_own: bool = True,
    tile_values: int = TILE_VALUES,
) -> DataFrame:
    """Return each query's top ``k`` matches as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs have ``vec_id`` and ``embedding``; other columns are ignored. Each component ``x`` is quantized to
    ``floor(scale * x)``, so scores are exact integers, clamped to the range of a long. Ties go to the smaller id.
    Shorter vectors are zero-padded. ``skip_own`` excludes matches with the query's own id. Rows with a null id or
    vector, or a null or non-finite component, are dropped. Duplicate vectors are all candidates, but queries are
    deduplicated by id, keeping the lexicographically smallest vector.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = vectors.sparkSession
    ship_package(spark)
    vectors = _filter_valid_vectors(vectors)
    queries = (
        _filter_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )
    (num_vectors, dim), (num_queries, query_dim) = (
        df.selectExpr("count(*)", "nvl(max(size(embedding)), 0)").first()
        for df in (vectors, queries)
    )
    dim = max(dim, query_dim, 1)
    parallelism = min(
        spark.sparkContext.defaultParallelism, num_vectors // _MIN_SHARD_ROWS
    )
    num_shards = max(math.ceil(num_vectors * dim / tile_values), parallelism, 1)
    num_batches = max(math.ceil(num_queries * dim / tile_values), 1)

    def search_tile(shard: pa.Table, batch: pa.Table) -> pa.Table:
        hits = np.zeros((3, 0), np.int64)
        if len(shard) and len(batch):
            index = BlockIndex(
                shard["vec_id"].to_numpy(), _quantize(shard["embedding"], dim, scale)
            )
            query_matrix = _quantize(batch["embedding"], dim, scale)
            hits = index.search(
                batch["vec_id"].to_numpy(), query_matrix, k, skip_own=skip_own
            )
        return pa.table(list(hits), ["query_id", "vec_id", "score"])

    # Tiles are small but compute-heavy, so set the partition count explicitly to stop AQE coalescing them by size.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    tiled_dfs = _replicate_to_tiles(
        vectors, "shard", num_shards, "batch", num_batches
    ), _replicate_to_tiles(queries, "batch", num_batches, "shard", num_shards)
    left, right = (
        df.repartition(num_partitions, "shard", "batch").groupBy("shard", "batch")
        for df in tiled_dfs
    )
    hits = left.cogroup(right).applyInArrow(
        search_tile, "query_id bigint, vec_id bigint, score bigint"
    )
    top_hits = get_top_n_per_group(hits, ["query_id"], [F.desc("score"), "vec_id"], k)
    return top_hits.selectExpr("query_id", "place AS rank", "vec_id", "score")


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed = df.select(
        F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>")
    )
    # Spark orders NaN above infinity, so this comparison also excludes NaN.
    return typed.filter(
        "vec_id IS NOT NULL AND forall(embedding, x -> abs(x) < double('infinity'))"
    )


def _replicate_to_tiles(
    df: DataFrame,
    bucket_col: str,
    num_buckets: int,
    replica_col: str,
    num_replicas: int,
) -> DataFrame:
    """Salt rows into buckets, spreading duplicates too, and replicate each row for every bucket of the other side."""
    bucket = F.pmod(row_salt(["vec_id", "embedding"]), F.lit(num_buckets)).cast("int")
    return df.withColumn(bucket_col, bucket).withColumn(
        replica_col, F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
    )


def _quantize(embeddings: pa.ChunkedArray, dim: int, scale: float) -> np.ndarray:
    vectors = embeddings.combine_chunks()
    matrix = np.zeros((len(vectors), dim))
    matrix[np.arange(dim) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return np.nan_to_num(np.floor(scale * matrix))
