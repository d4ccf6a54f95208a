"""Exact Jaccard similarity self-join on word shingles, with near-duplicate clustering by connected components.

1. :mod:`~feedpulse.llm.shingles` sorts the tokens of each set and prunes sets with too few shared shingles.
2. Identical sets are deduplicated, keeping a count of their copies.
3. In an oversized family, the sets close to the most typical one (the pivot) form a core. They are connected through
   the pivot and never compared pairwise, so a huge cluster of near duplicates costs about as much as scanning it.
4. Families are split into buckets of bounded size (the ``home`` column). A set probes the other buckets of its
   family, and those of families that share a prefix token with its own. Matching sets always share a prefix token,
   so each pair is co-located exactly once.
5. Each task indexes a bucket with :mod:`~feedpulse.llm.set_index` and streams the probe sets against the index. It
   returns a match count and one edge per set, without materializing the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, chain, groupby, pairwise
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedpulse.llm.set_index import RankedSet, SetMatcher
from feedpulse.llm.shingles import (
    CHUNK_BYTES,
    SimilarityConfig,
    doc_frequency_bound,
    build_ranked_sets,
    text_hash,
)
from feedpulse.operators.contacts import connected_components
from feedpulse.operators.joins import Lookup, join_lookup
from feedpulse.scratch import materialize_to_parquet

# Every set counts as at least this many tokens toward a bucket's capacity, which also bounds the sets per bucket.
_MIN_SET_WEIGHT = 512


@dataclass(frozen=True)
class TaskSizes:
    """Per-task memory limits: bytes of text per chunk and indexed tokens per bucket. Neither affects results."""

    chunk_bytes: int = CHUNK_BYTES
    home_tokens: int = 2**20


class _BucketAssignment(NamedTuple):
    home: tuple[int, int]
    is_guest: bool
    node: int
    copies: int
    set: RankedSet


def jaccard_join(
    docs: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    sizes: TaskSizes = TaskSizes(),
    *,
    count_links: bool = True,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` (the count of other matching rows) per row.

    ``component_id`` is the smallest ``doc_id`` in the row's connected component, including its own; null ids sort
    last. A text that is null or has no words has an empty set and matches nothing. Duplicate rows match each other
    like any other copies, the similarity threshold is inclusive, and other columns are ignored.

    Counting links requires comparing all loosely similar near duplicates pairwise, which takes quadratic time in a
    huge cluster. With ``count_links=False``, ``n_links`` is omitted and every set that matches a pivot is in its core.
    """
    components = _assign_components(docs, likeness, sizes, count_links=count_links)
    result = components.selectExpr(
        "doc_id", "size AS n_shingles", "first_id AS component_id", "links AS n_links"
    )
    return result if count_links else result.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    sizes: TaskSizes = TaskSizes(),
) -> DataFrame:
    """Keep the row with the smallest id in each :func:`jaccard_join` component, preserving all its columns.

    Ties on id are broken by text hash, and one arbitrary row is kept among exact duplicates. Rows without words
    match nothing, so they are all kept.
    """
    duplicates = _assign_components(docs, likeness, sizes, count_links=False).filter(
        "group_size > 1"
    )
    is_first = F.col("doc_id").eqNullSafe(F.col("first_id")) & (
        F.col("text_hash") == F.col("first_hash")
    )
    duplicate_keys = Lookup(
        duplicates.groupBy(_row_key(F.col("text_hash")), is_first.alias("is_first"))
        .count()
        .filter("NOT is_first OR count > 1")
        .drop("count")
    )
    flagged = duplicate_keys.join(
        docs.select(F.struct("*").alias("row"), _row_key(text_hash())), ["key"], "left"
    )
    deduplicated = flagged.filter("is_first IS NULL")
    if not duplicate_keys.table.filter("is_first").isEmpty():
        deduplicated = deduplicated.unionByName(
            flagged.filter("is_first").dropDuplicates(["key"])
        )
    return deduplicated.select("row.*")


def _row_key(hashed_text: Column) -> Column:
    return F.concat_ws(":", F.col("doc_id").cast("bigint"), hashed_text).alias("key")


def _assign_components(
    docs: DataFrame, likeness: SimilarityConfig, sizes: TaskSizes, *, count_links: bool
) -> DataFrame:
    """Annotate each row with its component's first row and size. ``links`` is exact only with ``count_links``."""
    ranked_sets = materialize_to_parquet(
        build_ranked_sets(docs, likeness, sizes.chunk_bytes), "shingle-sets"
    )
    # Jaccard distance is a metric, so sets within half the maximum distance of a pivot all match each other.
    core_percent = (100 + likeness.percent) / 2 if count_links else likeness.percent
    sets = _assign_buckets(
        _deduplicate_sets(
            ranked_sets.filter("digest IS NOT NULL"), core_percent, sizes
        ),
        sizes,
    )
    core_edges = sets.filter("family < 0").selectExpr(
        "node", "pivot AS partner", "family_copies - copies AS links"
    )
    edges = materialize_to_parquet(
        _compare(_replicate_to_buckets(sets, likeness), likeness).unionByName(
            core_edges
        ),
        "jaccard-edges",
    )

    components = connected_components(
        edges.filter("node != partner").selectExpr("node AS a", "partner AS b")
    )
    members = materialize_to_parquet(
        sets.join(
            edges.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .join(components, "node", "left")
        .selectExpr(
            "digest",
            "copies",
            "first",
            "nvl(links, 0) + copies - 1 AS links",
            "nvl(component, node) AS id",
        ),
        "jaccard-members",
    )
    component_stats = members.groupBy("id").agg(
        F.min("first")["doc_id"].alias("first_id"),
        F.min("first")["text_hash"].alias("first_hash"),
        F.sum("copies").alias("group_size"),
    )
    stats_by_digest = join_lookup(
        members.select("digest", "links", "id"), component_stats, ["id"]
    ).drop("id")
    ranked_sets = ranked_sets.select("doc_id", "text_hash", "size", "digest")
    singleton_defaults = {
        "links": F.lit(0),
        "first_id": F.col("doc_id"),
        "first_hash": F.col("text_hash"),
        "group_size": F.lit(1),
    }
    candidates = join_lookup(
        ranked_sets.filter("digest IS NOT NULL"), stats_by_digest, ["digest"]
    )
    return candidates.unionByName(
        ranked_sets.filter("digest IS NULL").withColumns(singleton_defaults)
    )


def _total_set_weight() -> Column:
    return F.sum(F.greatest("size", F.lit(_MIN_SET_WEIGHT)))


def _deduplicate_sets(
    ranked_sets: DataFrame, core_percent: float, sizes: TaskSizes
) -> DataFrame:
    """Return one row per distinct set, keyed by ``node``. Each core becomes a separate family with a negative id."""
    oversized_families = (
        ranked_sets.groupBy("family")
        .agg(
            _total_set_weight().alias("room"),
            F.min(F.struct(-F.col("typicality"), "row"))["row"].alias("row"),
        )
        .filter(F.col("room") > sizes.home_tokens)
    )
    pivots = join_lookup(
        ranked_sets, oversized_families.select("row"), ["row"], "left_semi"
    ).selectExpr(
        "family", "row AS pivot", "size AS pivot_size", "tokens AS pivot_tokens"
    )
    distinct_sets = ranked_sets.groupBy("digest", "family", "size").agg(
        F.min("row").alias("node"),
        F.count("*").alias("copies"),
        F.min(
            F.struct(F.isnull("doc_id").alias("is_null"), "doc_id", "text_hash")
        ).alias("first"),
        F.first("tokens").alias("tokens"),
    )
    in_core = f"100 * overlap >= {core_percent} * (size + pivot_size - overlap)"
    return materialize_to_parquet(
        join_lookup(distinct_sets, pivots, ["family"], "left")
        .withColumn(
            "overlap",
            F.array_size(F.array_intersect("tokens", "pivot_tokens")).cast("bigint"),
        )
        .withColumn("family", F.expr(f"if({in_core}, ~family, family)"))
        .drop("overlap", "pivot_size", "pivot_tokens"),
        "distinct-sets",
    )


def _assign_buckets(sets: DataFrame, sizes: TaskSizes) -> DataFrame:
    """Add the family's bucket count (``homes``), the set's bucket (``home``) and, for cores, ``family_copies``."""
    family_stats = sets.groupBy("family").agg(
        F.ceil(_total_set_weight() / sizes.home_tokens).alias("homes"),
        F.sum("copies").alias("family_copies"),
    )
    return (
        join_lookup(
            sets, family_stats.filter("homes > 1 OR family < 0"), ["family"], "left"
        )
        .fillna(1, ["homes"])
        .withColumn("home", F.pmod(F.xxhash64("digest"), "homes"))
    )


def _find_candidate_families(sets: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Pair each ``family`` with every larger family (``host``) that may contain a match for one of its sets."""
    percent = likeness.percent
    prefix = (
        f"slice(tokens, 1, int(size(tokens) - ({percent} * size + 99) div 100 + 1))"
    )
    # Positional filter: the size of the largest set that can match if this is the pair's first common token.
    max_match_size = f"bigint(shared - position) * {100 + percent} div {percent} - size"
    postings = (
        sets.withColumn("shared", F.size("tokens"))
        .selectExpr(
            "family",
            "homes",
            "size",
            "copies",
            "shared",
            f"posexplode({prefix}) AS (position, token)",
        )
        .groupBy("token", "family", "homes")
        .agg(
            F.min("size").alias("smallest"),
            F.max(F.expr(max_match_size)).alias("reach"),
            F.sum("copies").alias("holders"),
        )
        # Most tokens occur in only one family, and their document frequency bound is enough to prune them.
        .filter(F.col("holders") + 1 < doc_frequency_bound(F.col("token")))
    )
    return (
        postings.alias("a")
        .join(postings.alias("b"), "token")
        .filter(
            "(a.homes, a.family) < (b.homes, b.family) AND a.smallest <= b.reach AND b.smallest <= a.reach"
        )
        .selectExpr("a.family", "b.family AS host", "b.homes AS host_homes")
        .distinct()
    )


def _replicate_to_buckets(sets: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Emit each set once for its own bucket, and as a probe (``is_guest``) for every other bucket it must search."""

    def to_assignments(
        df: DataFrame, family_expr: str, bucket_expr: str, is_probe: bool
    ) -> DataFrame:
        assignment_exprs = [
            f"{family_expr} AS family",
            f"{bucket_expr} AS home",
            f"{is_probe} AS is_guest",
        ]
        return df.selectExpr(*assignment_exprs, "node", "copies", "size", "tokens")

    # For each pair of buckets in a family, the parity of their sum picks the indexed side, to balance the probes.
    sibling_buckets = "explode(filter(sequence(0, homes - 1), h -> h != home AND (h > home) = ((h + home) % 2 = 0)))"
    cross_family_sets = join_lookup(
        sets, _find_candidate_families(sets, likeness), ["family"]
    )
    return (
        to_assignments(sets, "family", "home", False)
        .union(
            to_assignments(
                sets.filter("homes > 1 AND family >= 0"),
                "family",
                sibling_buckets,
                True,
            )
        )
        .union(
            to_assignments(
                cross_family_sets, "host", "explode(sequence(0, host_homes - 1))", True
            )
        )
    )


def _compare(visits: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return the ``node``, a connected ``partner`` and the match count (``links``) per matched bucket assignment."""

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buckets = groupby(_read_assignments(batches), attrgetter("home"))
        edges = chain.from_iterable(
            _match_within_bucket(assignments, likeness, is_core=family < 0)
            for (family, _), assignments in buckets
        )
        for edge_batch in batched(edges, 10_000):
            yield pa.record_batch(
                list(np.array(edge_batch, np.int64).T), ["node", "partner", "links"]
            )

    # Compute cost is far from proportional to data size, so these partitions must not be coalesced by size.
    num_partitions = int(visits.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorted_assignments = visits.repartition(
        num_partitions, "family", "home"
    ).sortWithinPartitions("family", "home", "is_guest", "size")
    return sorted_assignments.mapInArrow(
        match_partition, "node bigint, partner bigint, links bigint"
    )


def _read_assignments(batches: Iterator[pa.RecordBatch]) -> Iterator[_BucketAssignment]:
    for batch in batches:
        tokens = batch["tokens"].values.to_numpy()
        bounds = pairwise(batch["tokens"].offsets.to_numpy().tolist())
        column_names = ("family", "home", "is_guest", "node", "copies", "size")
        columns = (
            batch[name].to_numpy(zero_copy_only=False).tolist() for name in column_names
        )
        for family, bucket, is_probe, node, copies, size, (start, stop) in zip(
            *columns, bounds
        ):
            yield _BucketAssignment(
                (family, bucket),
                is_probe,
                node,
                copies,
                RankedSet(size, tokens[start:stop]),
            )


def _match_within_bucket(
    visits: Iterator[_BucketAssignment], likeness: SimilarityConfig, *, is_core: bool
) -> Iterator[tuple[int, int, int]]:
    """Compare a bucket's own sets with each other and with its probes. The probes must come last in the input."""
    members, first_probe = [], []
    for assignment in visits:
        (first_probe if assignment.is_guest else members).append(assignment)
        if first_probe:
            break
    local_probes = [] if is_core or len(members) == 1 else members
    if not members or not (local_probes or first_probe):
        return
    matcher = SetMatcher([member.set for member in members], likeness)
    copies = np.array([member.copies for member in members])
    link_counts = np.zeros(len(members), np.int64)
    roots = np.arange(len(members))

    def merge_components(indices: np.ndarray) -> None:
        if (matched_roots := roots[indices]).min() < matched_roots.max():
            roots[np.isin(roots, matched_roots)] = matched_roots.min()

    for index, member in enumerate(local_probes):
        matches = matcher.matches(member.set)
        link_counts[index] += copies[matches[matches != index]].sum()
        merge_components(np.append(matches, index))
    for probe in chain(first_probe, visits):
        if len(matches := matcher.matches(probe.set)):
            link_counts[matches] += probe.copies
            merge_components(matches)
            yield probe.node, members[matches[0]].node, copies[matches].sum()
    for index in np.flatnonzero(link_counts):
        yield members[index].node, members[roots[index]].node, link_counts[index]
