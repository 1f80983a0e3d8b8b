"""Graph operators that run as a short series of joins.

Each iteration is checkpointed to a scratch table, which truncates lineage, so a lost executor costs at
most one iteration. Neighbours are only aggregated, never collected, so high-degree nodes are safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from covermart.operators.joins import spread_join
from covermart.operators.reshape import union_all
from covermart.sources.scratch import ScratchSpace

# Depth is a 32-bit integer. Only a route that keeps doubling around a cycle can overflow it.
_MAX_DEPTH = 2**31 - 1
# Maximum fan-out when extending a route. If its ancestor has more unresolved routes, it waits for them.
_MAX_JUMP = 8


def connected_components(edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Label each ``node`` of the undirected ``edges`` (``a``, ``b``) with its connected ``component``.

    Uses randomised contraction (Boegeholz, Brand and Todor, 2020). Each iteration relabels every node
    with the lowest-hashing node among itself and its neighbours, then drops the resulting self-loops,
    until no edges remain. For any graph, the expected number of iterations is logarithmic in the size
    of the largest component. A label is one of its component's nodes. Nodes with only self-loops
    are excluded.
    """
    label_mappings = []
    edges = scratch.store(_normalize_edges(edges), "edges")
    while not edges.isEmpty():
        mapping = scratch.store(
            _min_hash_neighbours(edges, seed=len(label_mappings)), "names"
        )
        label_mappings.append(mapping)
        for endpoint in ("a", "b"):
            labelled_edges = spread_join(
                edges, mapping.withColumnRenamed("node", endpoint), endpoint
            )
            edges = labelled_edges.drop(endpoint).withColumnRenamed(
                "component", endpoint
            )
        edges = scratch.store(_normalize_edges(edges), "edges")

    # Later mappings are smaller, so compose them first.
    labels = label_mappings.pop() if label_mappings else edges.toDF("node", "component")
    for mapping in reversed(label_mappings):
        final_labels = labels.selectExpr("node AS component", "component AS final")
        labels = spread_join(mapping, final_labels, "component", "left").selectExpr(
            "node", "coalesce(final, component) AS component"
        )
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    min_neighbours = (
        edges.selectExpr("stack(2, a, b, b, a) AS (node, other)")
        .groupBy("node")
        .agg(expr(f"min_by(other, xxhash64(other, {seed})) AS other"))
    )
    return min_neighbours.selectExpr(
        "node",
        f"IF(xxhash64(other, {seed}) < xxhash64(node, {seed}), other, node) AS component",
    )


def nearest_roots(edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Find each node's nearest ``root`` and its ``depth``, given directed ``edges`` (``node``, ``parent``).

    Roots have no parent and get no output row. Ties go to the smallest root, and a node with no reachable
    root gets nulls. Uses pointer jumping: each iteration extends a node's routes by those of the ancestors
    they reach, so a chain of length n takes log n iterations. Each iteration writes only unresolved nodes
    and the ancestors they reach; a resolved node stays in the output of the iteration that found its root.
    """
    edges = scratch.store(
        edges.filter("node != parent").select("node", "parent").distinct(), "links"
    )
    children = edges.select("node").distinct()
    non_roots = children.selectExpr("node AS parent", "false AS rooted")
    routes = spread_join(edges, non_roots, "parent", "left").selectExpr(
        "node",
        "parent AS ancestor",
        "1L AS steps",
        "coalesce(rooted, true) AS rooted",
        "true AS fresh",
    )
    iterations = [scratch.store(_keep_shortest_routes(routes), "routes")]
    # Once an iteration improves no route to a root, no later one can: the unresolved routes are cyclic.
    while (
        iterations[-1]
        .selectExpr("any(rooted AND fresh) AND any(NOT rooted)")
        .first()[0]
    ):
        iterations.append(
            scratch.store(
                _keep_shortest_routes(_extend_routes(iterations[-1])), "routes"
            )
        )
    resolved = _keep_shortest_routes(union_all(iterations).filter("rooted AND fresh"))
    return children.join(
        resolved.selectExpr("node", "ancestor AS root", "int(steps) AS depth"),
        "node",
        "left",
    )


def _keep_shortest_routes(routes: DataFrame) -> DataFrame:
    """Keep each node's shortest route to any root, and its shortest route to each non-root ancestor."""
    shortest = expr("min(struct(steps, ancestor, fresh)) AS best")
    non_root_ancestor = expr("IF(rooted, NULL, ancestor) AS open_end")
    return (
        routes.groupBy("node", "rooted", non_root_ancestor)
        .agg(shortest)
        .select("node", "rooted", "best.*")
    )


def _extend_routes(routes: DataFrame) -> DataFrame:
    """Extend each unresolved route by its ancestor's routes, and keep the resolved routes still needed."""
    resolved = routes.filter("rooted")
    unresolved = routes.filter("NOT rooted")
    high_fanout = unresolved.groupBy("node").count().filter(f"count > {_MAX_JUMP}")
    self_routes = high_fanout.selectExpr(
        "node", "node AS ancestor", "0L AS steps", "false AS rooted"
    )
    next_hops = union_all(
        [
            resolved,
            spread_join(unresolved, high_fanout, "node", "left_anti"),
            self_routes,
        ]
    )
    frontier = unresolved.selectExpr(
        "node AS start", "ancestor AS node", "steps AS steps_before"
    )
    extended = (
        spread_join(frontier, next_hops, "node")
        .selectExpr(
            "start AS node",
            "ancestor",
            "steps_before + steps AS steps",
            "rooted",
            "true AS fresh",
        )
        .filter(f"ancestor != node AND steps <= {_MAX_DEPTH}")
    )
    active_nodes = unresolved.selectExpr("stack(2, node, ancestor) AS node").distinct()
    return union_all(
        [
            resolved.join(active_nodes, "node", "left_semi").withColumn(
                "fresh", lit(False)
            ),
            extended,
        ]
    )
