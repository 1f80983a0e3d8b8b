"""Test graph operators against pure-Python reference implementations."""

import random
from collections import defaultdict

import pytest

from covermart.operators.graph import connected_components, nearest_roots
from covermart.sources.scratch import ScratchSpace
from tests.support import make_df


def chain_edges(start, length):
    return [(node + 1, node) for node in range(start, start + length)]


def random_edges(seed, num_nodes, num_edges):
    rng = random.Random(seed)
    return [
        (rng.randrange(num_nodes), rng.randrange(num_nodes)) for _ in range(num_edges)
    ]


GRAPHS = {
    "empty": [],
    "sparse": random_edges(1, 300, 260),
    "dense": random_edges(2, 120, 200),
    "long chain and hub": chain_edges(0, 1_500)
    + [(leaf, -7) for leaf in range(5_000, 5_400)],
    "cycles": [
        *chain_edges(0, 6),
        (0, 6),
        (9, 3),
        *chain_edges(20, 2),
        (20, 22),
        (21, 30),
        (40, 40),
        (41, 40),
        (41, 40),
    ],
    "short cut and tie": [
        *chain_edges(0, 40),
        (30, 100),
        (50, 61),
        (50, 60),
        (35, 50),
        (20, 2),
    ],
    "ladder": [(node, node - step) for node in range(2, 120) for step in (1, 2)],
    "wide forks": [
        (node, node - step) for node in range(12, 60) for step in range(1, 13)
    ],
}


class RecordingScratchSpace(ScratchSpace):
    def __init__(self, spark):
        super().__init__(spark)
        self.tables = []

    def store(self, df, label):
        self.tables.append(super().store(df, label))
        return self.tables[-1]


def reference_components(edges):
    component_by_node = {}
    for a, b in edges:
        if a != b:
            smaller, larger = sorted(
                (component_by_node.setdefault(node, {node}) for node in (a, b)), key=len
            )
            larger |= smaller
            component_by_node.update(dict.fromkeys(smaller, larger))
    return {frozenset(component) for component in component_by_node.values()}


def reference_roots(edges):
    children = defaultdict(set)
    for node, parent in edges:
        if node != parent:
            children[parent].add(node)
    non_roots = set().union(*children.values())
    resolved, frontier, depth = (
        {},
        {root: root for root in children.keys() - non_roots},
        0,
    )
    while frontier:
        depth += 1
        candidates = sorted(
            (root, child) for node, root in frontier.items() for child in children[node]
        )
        frontier = {
            child: root for root, child in reversed(candidates) if child not in resolved
        }
        resolved |= {child: (root, depth) for child, root in frontier.items()}
    return {node: resolved.get(node, (None, None)) for node in non_roots}


@pytest.mark.parametrize("name", GRAPHS)
def test_connected_components_match_reference_in_bounded_iterations(spark, name):
    edges_df = make_df(spark, GRAPHS[name], a="bigint", b="bigint")
    with RecordingScratchSpace(spark) as scratch:
        labels = connected_components(edges_df, scratch).collect()
    nodes_by_component = defaultdict(set)
    for node, component in labels:
        nodes_by_component[component].add(node)
    assert {
        frozenset(nodes) for nodes in nodes_by_component.values()
    } == reference_components(GRAPHS[name])
    assert len(labels) == len({node for node, _ in labels})
    assert len(scratch.tables) < 50


@pytest.mark.parametrize("name", GRAPHS)
def test_nearest_roots_match_reference_in_bounded_iterations(spark, name):
    with RecordingScratchSpace(spark) as scratch:
        rows = nearest_roots(
            make_df(spark, GRAPHS[name], node="bigint", parent="bigint"), scratch
        ).collect()
    expected = [
        (node, *root_and_depth)
        for node, root_and_depth in reference_roots(GRAPHS[name]).items()
    ]
    assert sorted(rows) == sorted(expected)
    assert len(scratch.tables) < 20


def test_later_iterations_do_not_rewrite_resolved_nodes(spark):
    direct_root_edges = [(node, -1) for node in range(1_000, 3_000)]
    with RecordingScratchSpace(spark) as scratch:
        nearest_roots(
            make_df(
                spark,
                chain_edges(0, 20) + direct_root_edges,
                node="bigint",
                parent="bigint",
            ),
            scratch,
        )
        _, first_count, *later_counts = (table.count() for table in scratch.tables)
    assert first_count == 2_020 and len(later_counts) > 3 and max(later_counts) <= 20
