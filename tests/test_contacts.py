"""Test contact groups against a reference breadth-first search."""

import random
from collections import defaultdict
from itertools import pairwise

import pytest

from feedpulse.operators.contacts import connected_components
from feedpulse.plans.users import contact_groups
from tests.compare import rows_of, run_sql


def find_connected_components(nodes, neighbours) -> list[set]:
    components, unvisited = [], set(nodes)
    while unvisited:
        component, frontier = set(), {unvisited.pop()}
        while frontier:
            component |= frontier
            frontier = {
                neighbour for node in frontier for neighbour in neighbours[node]
            } - component
        components.append(component)
        unvisited -= component
    return components


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir", "empty_dir"])
def test_contact_groups_match_breadth_first_search(spark, request, data):
    data_dir = request.getfixturevalue(data)
    messages = run_sql("SELECT user_id, receiver_id FROM message_actions", data_dir)
    edges = {tuple(row.values()) for row in messages.to_pylist()}
    neighbours = defaultdict(set)
    for sender, receiver in edges:
        if sender != receiver and (receiver, sender) in edges:
            neighbours[sender].add(receiver)
    components = find_connected_components(
        {user for edge in edges for user in edge} - {None}, neighbours
    )
    expected = [
        (user, min(component), len(component), len(neighbours[user]))
        for component in components
        for user in component
    ]
    assert rows_of(contact_groups(spark, data_dir)) == sorted(expected)


def assert_components_match(spark, edges, few_links):
    neighbours = defaultdict(set)
    actual = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    for node, component in connected_components(
        spark.createDataFrame(edges, "a long, b long"), few_links
    ).collect():
        actual[component].add(node)
    assert sorted(map(sorted, actual.values())) == sorted(
        map(sorted, find_connected_components(neighbours, neighbours))
    )


def test_contraction_alone_resolves_long_chain_and_random_edges(spark):
    rng = random.Random(4)
    random_edges = [tuple(rng.sample(range(1000, 1400), 2)) for _ in range(200)]
    assert_components_match(spark, [*pairwise(range(500)), *random_edges], few_links=0)


def test_query_planning_stays_fast_over_many_iterations(spark):
    chain_df = spark.range(200_000).selectExpr("id AS a", "id + 1 AS b")
    sizes_df = connected_components(chain_df, few_links=0).groupBy("component").count()
    assert [size for _, size in sizes_df.collect()] == [200_001]


def test_salted_joins_handle_high_degree_node(spark, as_if_huge):
    assert_components_match(
        spark,
        [*((-1, leaf) for leaf in range(150)), *pairwise(range(200, 260))],
        few_links=60,
    )
