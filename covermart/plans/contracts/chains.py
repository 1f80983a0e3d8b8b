"""Traverses contract relations to resolve each renewal or child contract to its root contract."""

from __future__ import annotations

from pyspark.sql import DataFrame

from covermart.operators.graph import nearest_roots
from covermart.operators.joins import spread_join
from covermart.sources.catalog import Sources
from covermart.sources.scratch import ScratchSpace


def find_root_contracts(sources: Sources, scratch: ScratchSpace) -> DataFrame:
    """Return each contract's nearest root and depth. Both are null if its ancestors lead only to cycles."""
    contracts = sources["contract"].select("cont_id")
    edges = sources["contract_relation"].selectExpr(
        "child_cont_id AS node", "cont_id AS parent"
    )
    for endpoint in ("node", "parent"):
        edges = spread_join(edges, contracts.toDF(endpoint), endpoint, "left_semi")
    roots = nearest_roots(edges, scratch)
    children = roots.selectExpr(
        "node AS cont_id", "root", "depth", "true AS has_parent"
    )
    return contracts.join(children, "cont_id", "left").selectExpr(
        "cont_id",
        "IF(has_parent, root, cont_id) AS root_id",
        "IF(has_parent, depth, 0) AS depth",
    )
