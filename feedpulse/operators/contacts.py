"""Build the messenger contact graph and find its connected components."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.operators.joins import Lookup, join_lookup
from feedpulse.scratch import materialize, materialize_to_parquet

# Switch to single-task union-find once graph contraction leaves at most this many edges.
MAX_LOCAL_EDGES = 20_000


def build_contact_edges(messages: DataFrame) -> DataFrame:
    """Return one edge ``a <= b`` per user pair with a message; ``is_mutual`` is true if each messaged the other.

    A self-message or a message with a null receiver produces a self-loop, which is never mutual.
    """
    min_id = F.least("user_id", "receiver_id")
    max_id = F.greatest("user_id", "receiver_id")
    pairs = messages.groupBy(min_id.alias("a"), max_id.alias("b"))
    return pairs.agg((F.min("user_id") != F.max("user_id")).alias("is_mutual"))


def connected_components(
    edges: DataFrame, few_links: int = MAX_LOCAL_EDGES
) -> DataFrame:
    """Label each ``node`` of the undirected edges ``(a, b)`` with its connected ``component``.

    Each iteration orders the nodes by a new hash and contracts every node into the first node in its
    neighbourhood, itself included. This removes a constant fraction of the nodes on average, so even a long
    chain takes a logarithmic number of progressively smaller iterations (Bögeholz, Brand and Todor,
    "In-database connected component analysis", 2020). Adjacency lists are never collected.
    """
    contractions = []
    for iteration in count():
        endpoints = edges.selectExpr(
            "explode(array(a, b)) AS node",
            f"if(xxhash64({iteration}, a) < xxhash64({iteration}, b), a, b) AS first",
        )
        component_lookup = Lookup(
            endpoints.groupBy("node").agg(
                F.expr(f"min_by(first, xxhash64({iteration}, first)) AS component")
            )
        )
        contractions.append(component_lookup.table)
        edges = _relabel(
            _relabel(edges.select("a", "b"), "a", component_lookup),
            "b",
            component_lookup,
        ).filter("a != b")
        edges = materialize_to_parquet(
            edges.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct(),
            "links",
        )
        if edges.count() <= few_links:
            break
    components = _run_local_union_find(edges)
    for contraction in reversed(contractions):
        components = _relabel(
            contraction.toDF("member", "label"), "label", Lookup(components)
        ).toDF("node", "component")
    return components


def find_contact_components(messages: DataFrame) -> DataFrame:
    """Return each user's mutual-contact component (keyed by its minimum user id), its size and their contact count."""
    edges = materialize(build_contact_edges(messages))
    users = (
        edges.selectExpr("explode(array(a, b)) AS user_id", "is_mutual")
        .groupBy("user_id")
        .agg(F.count_if("is_mutual").alias("contacts"))
    )
    components = connected_components(edges.filter("is_mutual")).withColumnRenamed(
        "node", "user_id"
    )
    members = materialize(
        users.join(components, "user_id", "left").withColumn(
            "component", F.coalesce("component", "user_id")
        )
    )
    groups = members.groupBy("component").agg(
        F.min("user_id").alias("group_id"), F.count("*").alias("group_size")
    )
    return join_lookup(members, groups, ["component"]).select(
        "user_id", "group_id", "group_size", "contacts"
    )


def _relabel(df: DataFrame, node_col: str, component_lookup: Lookup) -> DataFrame:
    """Replace each node in ``node_col`` with its component, leaving unmatched nodes unchanged."""
    joined = component_lookup.join(
        df.withColumn("node", F.col(node_col)), ["node"], "left"
    )
    return joined.withColumn(node_col, F.coalesce("component", node_col)).select(
        *df.columns
    )


def _run_local_union_find(edges: DataFrame) -> DataFrame:
    """Run union-find in a single task. The caller must check that the edge count is small."""

    def union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parents: dict[int, int] = {}

        def find_root(node: int) -> int:
            while parents.setdefault(node, node) != node:
                parents[node] = parents[parents[node]]
                node = parents[node]
            return node

        for batch in batches:
            for edge in batch.to_pylist():
                parents[find_root(edge["a"])] = find_root(edge["b"])
        nodes = list(parents)
        yield pa.record_batch(
            [pa.array(nodes, "int64"), pa.array(map(find_root, nodes), "int64")],
            ["node", "component"],
        )

    return edges.repartition(1).mapInArrow(union_find, "node bigint, component bigint")
