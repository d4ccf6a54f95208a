"""Convert documents to word shingle sets, ordered rarest first, dropping shingles unique to one document.

The ordering requires each shingle's document frequency. The corpus is partitioned into chunks of bounded size.
Each chunk pre-aggregates its shingle counts and shuffles them to hash buckets, which return totals only for shingles
that occur at least twice. This avoids skew: a shingle shared by a third of the corpus costs one entry per chunk,
and its posting list is never materialized.

Shingles are counted by a truncated hash key. A key collision only overestimates frequency, which affects the
ordering but never the result. Sets are compared on 56 bits of each shingle's hash.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from feedpulse.llm.arrays import (
    distinct,
    lookup_sorted,
    lengths_to_offsets,
    pack,
    find_duplicates,
    find_run_starts,
    unpack,
)
from feedpulse.llm.words import TokenizedTexts, window_hashes
from feedpulse.llm.workers import ship_package, iter_slices, sanitize_text

# Approximate maximum text size per chunk, and the minimum size when splitting further to increase parallelism.
CHUNK_BYTES = 16 * 2**20
_MIN_CHUNK_BYTES = 2**18
_ROW_BYTES = 256

# A token has the frequency class in its high bits and the shingle hash in its low bits, so tokens sort rarest first.
_HASH_BITS = 56
_CLASSES_PER_DOUBLING = 3

_RANKED_SET_SCHEMA = pa.schema(
    {
        "size": pa.int64(),
        "digest": pa.binary(),
        "tokens": pa.list_(pa.int64()),
        "family": pa.int64(),
        "typicality": pa.int64(),
    }
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Two documents match if their ``width``-word shingle sets have a Jaccard similarity of at least ``percent``.

    Text is split on ASCII whitespace and ASCII-lowercased. A text shorter than ``width`` words is a single shingle.
    """

    width: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.width < 1 or self.percent not in range(1, 101):
            raise ValueError(
                "the width must be positive and the percentage a whole number from 1 to 100"
            )

    def least_overlap(self, size: int) -> int:
        """Return a lower bound on the overlap between a set of this size and any matching set."""
        return -(-self.percent * size // 100)

    def needed_overlap(self, size: int, other_sizes: np.ndarray) -> np.ndarray:
        """Return the overlap required for two sets of the given sizes to match."""
        return -(-self.percent * (size + other_sizes) // (100 + self.percent))


def build_ranked_sets(
    docs: DataFrame, config: SimilarityConfig, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Return a unique ``row`` id, ``doc_id``, ``text_hash`` and the shingle set ``size`` for each input row.

    Sets with enough shared shingles to be match candidates also get a ``digest`` (identical for equal sets), their
    sorted shared ``tokens``, a ``family`` key common to most near-duplicates, and a ``typicality`` score that is
    highest for the least edited member of a family. Materialize the result before use: ``row`` is non-deterministic.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(
        F.col("doc_id").cast("bigint"), text_hash(), sanitize_text("text").alias("text")
    )
    total_bytes = (
        docs.select(
            F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + _ROW_BYTES)
        ).first()[0]
        or 1
    )
    target_parallelism = min(
        2 * spark.sparkContext.defaultParallelism, total_bytes // _MIN_CHUNK_BYTES
    )
    min_chunks = max(math.ceil(total_bytes / chunk_bytes), target_parallelism)
    # Chunks and buckets are few and large, so assign them round-robin rather than by hash to balance the partitions.
    num_partitions = min(
        min_chunks, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    num_chunks = num_partitions * math.ceil(min_chunks / num_partitions)
    # A key is a bucket id followed by 32 more hash bits. There are roughly as many buckets as chunks.
    key_shift = np.uint64(32 - round(math.log2(num_chunks)))

    def count_keys(chunk: pa.Table) -> pa.Table:
        return _count_chunk_keys(chunk, config.width, key_shift)

    def rank_shingles(chunk: pa.Table, shared_keys: pa.Table) -> pa.Table:
        return _rank_chunk(chunk, shared_keys, config, key_shift)

    def repartition_and_group(df: DataFrame, id_col: str) -> GroupedData:
        return (
            df.withColumn(id_col, F.col(id_col).cast("int"))
            .repartitionById(num_partitions, id_col)
            .groupBy(id_col)
        )

    chunks = repartition_and_group(
        texts.withColumn(
            "chunk", F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(num_chunks))
        ),
        "chunk",
    )
    partial_counts = chunks.applyInArrow(
        count_keys, "bucket bigint, asker int, keys binary, counts binary"
    )
    shared_keys = repartition_and_group(partial_counts, "bucket").applyInArrow(
        _find_shared_keys, "asker int, bucket int, keys binary, classes binary"
    )
    return chunks.cogroup(repartition_and_group(shared_keys, "asker")).applyInArrow(
        rank_shingles,
        "size bigint, digest binary, tokens array<bigint>, family bigint, typicality bigint, "
        "row bigint, doc_id bigint, text_hash bigint",
    )


def text_hash() -> Column:
    """Hash the text to distinguish rows with the same ``doc_id``."""
    return F.xxhash64("text").alias("text_hash")


def doc_frequency_bound(token: Column) -> Column:
    """Return a strict upper bound on the token's document frequency."""
    return F.pow(2, (F.shiftright(token, _HASH_BITS) + 1) / _CLASSES_PER_DOUBLING)


def shingle_sets(texts: pa.ChunkedArray, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted 64-bit hashes of each text's distinct shingles."""
    for text_slice in (
        text_slice for batch in texts.chunks for text_slice in iter_slices(batch)
    ):
        words = TokenizedTexts.of(pc.ascii_lower(text_slice))
        word_hashes = words.hashes()
        shingle_hashes = window_hashes(word_hashes, width)
        for start, stop in pairwise(words.offsets.tolist()):
            if stop - start >= width:
                yield distinct(shingle_hashes[start : stop - width + 1])
            else:
                yield window_hashes(word_hashes[start:stop], max(stop - start, 1))


def _count_chunk_keys(chunk: pa.Table, width: int, key_shift: np.uint64) -> pa.Table:
    """Count the shingle keys in a chunk, returning one row of packed keys and counts per bucket."""
    keys = np.concatenate(list(shingle_sets(chunk["text"], width))) >> key_shift
    keys.sort()
    starts = find_run_starts(keys)
    counts = np.diff(starts, append=len(keys)).astype(np.uint32)
    keys = keys[starts]
    offsets = np.append(find_run_starts(keys >> np.uint64(32)), len(keys))
    buckets = (keys[offsets[:-1]] >> np.uint64(32)).astype(np.int64)
    return pa.table(
        {
            "bucket": buckets,
            "asker": pa.repeat(chunk["chunk"][0], len(buckets)),
            "keys": pack(keys.astype(np.uint32), offsets),
            "counts": pack(counts, offsets),
        }
    )


def _find_shared_keys(questions: pa.Table) -> pa.Table:
    """Merge a bucket's partial counts and return each chunk's keys with a total above 1, with frequency classes."""
    keys, offsets = unpack(questions["keys"].combine_chunks(), np.uint32)
    counts, _ = unpack(questions["counts"].combine_chunks(), np.uint32)
    is_shared, indices = lookup_sorted(
        find_duplicates(np.concatenate([keys, keys[counts > 1]])), keys
    )
    indices = indices[is_shared]
    totals = np.bincount(indices, counts[is_shared])
    freq_classes = (_CLASSES_PER_DOUBLING * np.log2(totals)).astype(np.uint8)
    offsets = lengths_to_offsets(is_shared)[offsets]
    return pa.table(
        {
            "asker": questions["asker"],
            "bucket": questions["bucket"],
            "keys": pack(keys[is_shared], offsets),
            "classes": pack(freq_classes[indices], offsets),
        }
    )


def _rank_chunk(
    chunk: pa.Table,
    shared_keys: pa.Table,
    config: SimilarityConfig,
    key_shift: np.uint64,
) -> pa.Table:
    shared_keys = shared_keys.sort_by("bucket")
    keys, offsets = unpack(shared_keys["keys"].combine_chunks(), np.uint32)
    keys = (
        np.repeat(
            shared_keys["bucket"].to_numpy().astype(np.uint64) << np.uint64(32),
            np.diff(offsets),
        )
        | keys
    )
    freq_classes = unpack(shared_keys["classes"].combine_chunks(), np.uint8)[0].astype(
        np.uint64
    ) << np.uint64(_HASH_BITS)

    def build_ranked_set(hashes: np.ndarray) -> dict:
        is_shared, indices = lookup_sorted(keys, hashes >> key_shift)
        min_overlap = config.least_overlap(len(hashes))
        if not 0 < min_overlap <= np.count_nonzero(is_shared):
            return {"size": len(hashes)}
        tokens = np.sort(
            freq_classes[indices[is_shared]]
            | hashes[is_shared] >> np.uint64(64 - _HASH_BITS)
        ).view(np.int64)
        # Use the first token of the prefix's last frequency class: past a near-duplicate's edits, but in its prefix.
        family_index = int(
            np.searchsorted(tokens, tokens[-min_overlap] >> _HASH_BITS << _HASH_BITS)
        )
        return {
            "size": len(hashes),
            "digest": xxhash.xxh3_128_digest(hashes),
            "tokens": tokens,
            "family": int(tokens[family_index]),
            "typicality": 2 * (len(tokens) - family_index) - len(hashes),
        }

    ranked_sets = pa.Table.from_pylist(
        list(map(build_ranked_set, shingle_sets(chunk["text"], config.width))),
        _RANKED_SET_SCHEMA,
    )
    row_ids = chunk["chunk"].to_numpy().astype(np.int64) << 32 | np.arange(len(chunk))
    for name, column in {
        "row": pa.array(row_ids),
        "doc_id": chunk["doc_id"],
        "text_hash": chunk["text_hash"],
    }.items():
        ranked_sets = ranked_sets.append_column(name, column)
    return ranked_sets
