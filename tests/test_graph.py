"""Tests for graph algorithms, using breadth-first search as a reference implementation."""

import random
from functools import cache
from itertools import pairwise

import pytest

from partledger.operators import graph
from partledger.scratch import materialize
from tests.support.tables import create_dataframe, values


@pytest.fixture
def stored(spark):
    return lambda edges: materialize(
        create_dataframe(spark, {"src": "string", "dst": "string"}, edges).coalesce(1)
    )


def generate_random_edges(num_nodes, max_edges):
    rng = random.Random(max_edges)
    return sorted(
        {
            (f"n{rng.randrange(num_nodes):02d}", f"n{rng.randrange(num_nodes):02d}")
            for _ in range(max_edges)
        }
    )


def build_chain_edges(prefix, num_nodes):
    return list(pairwise(f"{prefix}{index:03d}" for index in range(num_nodes)))


def compute_shortest_distances(edges):
    """Return the minimum hop count for each reachable (source, target) pair, including 0 from a node to itself."""
    distances = {}
    for source in {node for edge in edges for node in edge}:
        frontier, hops = {source}, 0
        while frontier:
            distances |= {(source, node): hops for node in frontier}
            frontier, hops = {
                dst
                for src, dst in edges
                if src in frontier and (source, dst) not in distances
            }, hops + 1
    return distances


def mutual_groups(edges):
    distances = compute_shortest_distances(edges)
    components = {}
    for src, dst in distances:
        if (dst, src) in distances:
            components.setdefault(src, set()).add(dst)
    return {
        frozenset(component) for component in components.values() if len(component) > 1
    }


def group_nodes_by_label(labels_df):
    nodes_by_label = {}
    for node, label in labels_df.collect():
        nodes_by_label.setdefault(label, set()).add(node)
    return {frozenset(group) for group in nodes_by_label.values() if len(group) > 1}


def test_nearest_sources(spark, stored):
    edges = generate_random_edges(40, 60) + build_chain_edges("c", 10)
    sources = ["c000", *[f"n{index:02d}" for index in range(0, 40, 5)]]
    distances = {
        (source, source): 0 for source in sources
    } | compute_shortest_distances(edges)
    reachable = [
        (node, hops, source)
        for (source, node), hops in distances.items()
        if source in sources
    ]
    expected = [
        row
        for row in reachable
        if sum(other[0] == row[0] and other < row for other in reachable) < 2
    ]
    result_df = graph.find_nearest_sources(
        stored(edges),
        create_dataframe(spark, {"source": "string"}, zip(sources)),
        count=2,
    )
    assert values(result_df, "node", "distance", "source") == sorted(expected)


def test_longest_paths(stored):
    edges = [(src, dst) for src, dst in generate_random_edges(30, 150) if src < dst]
    depth = cache(
        lambda node: max(
            (depth(src) + 1 for src, dst in edges if dst == node), default=0
        )
    )
    height = cache(
        lambda node: max(
            (height(dst) + 1 for src, dst in edges if src == node), default=0
        )
    )
    expected = sorted(
        {(node, depth(node), height(node)) for edge in edges for node in edge}
    )
    assert values(graph.compute_longest_paths(stored(edges))) == expected


def test_strongly_connected_components_include_long_cycle(stored):
    edges = (
        generate_random_edges(60, 85)
        + build_chain_edges("ring", 150)
        + [("ring149", "ring000"), ("n01", "ring007")]
    )
    assert group_nodes_by_label(
        graph.find_strongly_connected_components(stored(edges))
    ) == mutual_groups(edges)


def test_strongly_connected_components_resolve_over_multiple_passes(stored):
    cycle_edges = [
        (f"{a}{index:03d}", f"{b}{index:03d}")
        for index in range(4)
        for a, b in ("ab", "ba")
    ]
    edges = cycle_edges + build_chain_edges("a", 4)
    assert group_nodes_by_label(
        graph.find_strongly_connected_components(stored(edges), relatives=2)
    ) == mutual_groups(edges)


def test_connected_components_follow_long_chains(stored):
    edges = generate_random_edges(80, 50) + build_chain_edges("c", 70)
    components = mutual_groups(edges + [(dst, src) for src, dst in edges])
    expected = sorted(
        (node, min(component)) for component in components for node in component
    )
    assert values(graph.find_connected_components(stored(edges))) == expected
