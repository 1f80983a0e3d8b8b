"""Groups near-duplicate embeddings by counting collisions on sorted one-dimensional projections.

Only compact sketches are shuffled to the cells (hash buckets) where collisions are counted. A skewed cell
is tiled across many tasks, and the near-duplicates causing the skew are not compared with each other.
Full vectors are then joined back for rows with a candidate pair, to compute exact cosine similarities.
Instead of emitting pairs, a task returns one row per vector with its link count and local component root.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, count, lit

from covermart.llm.arrays import list_array
from covermart.llm.collisions import PROJECTIONS, SIGN_BITS, Calibration, calibrate
from covermart.llm.crowds import (
    TILE_KEYS,
    find_skewed_cells,
    find_cliques,
    assign_tiles,
)
from covermart.llm.frames import with_fields
from covermart.llm.shipping import ship_package
from covermart.llm.vectors import as_matrix, l2_normalize, select_valid_vectors
from covermart.operators.graph import connected_components
from covermart.operators.joins import spread_join
from covermart.sources.scratch import ScratchSpace, store


def embedding_groups(
    df: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.999,
    block_rows: int = 1_000,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return the id, ``n_links``, ``component_id`` and ``kept`` flag for each row of ``df``.

    Two vectors are linked if their double-precision cosine similarity is at least ``threshold``; there
    are no false positives. A pair exactly at the threshold is found with probability ``recall``, and more
    similar pairs with higher probability. ``component_id`` is the smallest id in the connected component,
    and that vector is kept. A task holds at most two blocks of about ``block_rows`` vectors.

    Vectors that are null, empty or zero, or contain a null or non-finite element, are never linked, nor
    are vectors of different lengths. Identical vectors with different ids are linked and searched once.
    Rows sharing an id are treated as one vector and get the same result. A null id has no links and no
    component, and is not kept. Other columns are ignored, and empty input returns an empty result.
    """
    ship_package(df.sparkSession)
    with ScratchSpace(df.sparkSession) as scratch:
        vectors = scratch.store(
            select_valid_vectors(df, id_column, vector_column), "vectors"
        )
        calibration = calibrate(threshold, recall, vectors.count())
        nodes = vectors.groupBy("vector").agg(
            F.min("id").alias("node"), count("*").alias("copies")
        )
        nodes = scratch.store(_add_sketches(nodes, calibration), "classes")
        skewed_cells = scratch.store(find_skewed_cells(nodes, block_rows), "crowded")
        cliques = find_cliques(nodes, skewed_cells, threshold, scratch)
        candidates = _filter_candidate_rows(
            assign_tiles(nodes, skewed_cells, cliques, block_rows), calibration
        )
        candidate_vectors = spread_join(
            candidates, nodes.select("node", "copies", "vector"), "node"
        )
        edges = scratch.store(
            _verify_candidates(candidate_vectors, calibration, threshold), "links"
        )
        edges = edges.unionByName(cliques.withColumnRenamed("clique", "root"))

        components = connected_components(
            edges.selectExpr("node AS a", "root AS b"), scratch
        )
        linked = (
            edges.groupBy("node")
            .agg(F.sum("links").alias("links"))
            .join(components, "node")
        )
        linked = scratch.store(linked, "linked")
        component_ids = linked.groupBy("component").agg(F.min("node").alias("smallest"))
        labelled = nodes.join(
            spread_join(linked, component_ids, "component"), "node", "left"
        ).selectExpr(
            "vector",
            "coalesce(links, 0) + copies - 1 AS n_links",
            "coalesce(smallest, node) AS component_id",
        )
        members = spread_join(vectors, labelled.filter("n_links > 0"), "vector")
        results = store(members.drop("vector"), "groups")

    ids = df.select(col(id_column).cast("bigint").alias("id"))
    component = coalesce("component_id", "id")
    return spread_join(ids, results, "id", "left").select(
        col("id").alias(id_column),
        coalesce("n_links", lit(0)).alias("n_links"),
        component.alias("component_id"),
        coalesce(col("id") == component, lit(False)).alias("kept"),
    )


def _add_sketches(nodes: DataFrame, calibration: Calibration) -> DataFrame:
    @arrow_udf("sketch binary, cells array<bigint>, dimension int")
    def compute_sketches(vectors: pa.Array) -> pa.Array:
        dimensions = vectors.value_lengths().to_numpy()
        sketches = np.empty((len(vectors), PROJECTIONS + SIGN_BITS // 8), np.uint8)
        for dimension in np.unique(dimensions):
            mask = dimensions == dimension
            sketches[mask] = calibration.sketches(
                l2_normalize(as_matrix(vectors.filter(mask)))
            )
        cells = list_array(
            np.arange(len(vectors) + 1) * len(calibration.table_bits),
            calibration.cells(sketches).ravel(),
        )
        columns = [pa.array([row.tobytes() for row in sketches]), cells, dimensions]
        return pa.StructArray.from_arrays(columns, ["sketch", "cells", "dimension"])

    return with_fields(nodes, compute_sketches("vector"))


def _filter_candidate_rows(tiles: DataFrame, calibration: Calibration) -> DataFrame:
    """Keep the rows of ``tiles`` that belong to at least one candidate pair in their tile."""

    def filter_tile(tile: pa.Table) -> pa.Table:
        left, right, _ = _find_candidate_pairs(tile, calibration)
        return tile.take(np.union1d(left, right))

    return tiles.groupBy(*TILE_KEYS).applyInArrow(filter_tile, tiles.schema)


def _verify_candidates(
    tiles: DataFrame, calibration: Calibration, threshold: float
) -> DataFrame:
    """Check exact similarities and return each linked node's ``links`` count and ``root`` per tile."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        node_ids = tile["node"].to_numpy()
        copies = tile["copies"].to_numpy()
        left, right, is_candidate = _find_candidate_pairs(tile, calibration)
        unit_vectors = l2_normalize(as_matrix(tile["vector"]))
        adjacency = is_candidate & (
            unit_vectors[left] @ unit_vectors[right].T >= threshold
        )
        link_counts = np.zeros(len(node_ids), np.int64)
        link_counts[left] += adjacency @ copies[right]
        link_counts[right] += copies[left] @ adjacency
        roots = node_ids[_find_component_roots(len(node_ids), left, right, adjacency)]
        return pa.table({"node": node_ids, "links": link_counts, "root": roots}).filter(
            link_counts > 0
        )

    return tiles.groupBy(*TILE_KEYS).applyInArrow(
        verify_tile, "node bigint, links bigint, root bigint"
    )


def _find_candidate_pairs(
    tile: pa.Table, calibration: Calibration
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    table, low, high = (
        tile[name][0].as_py() for name in ("table", "low_block", "high_block")
    )
    indices = {
        block: np.flatnonzero(tile["block"].to_numpy() == block)
        for block in (low, high)
    }
    sketches = np.frombuffer(b"".join(tile["sketch"].to_pylist()), np.uint8).reshape(
        len(tile), -1
    )
    return calibration.candidates(
        sketches, tile["clique"].to_numpy(), indices[low], indices[high], table
    )


def _find_component_roots(
    size: int, left: np.ndarray, right: np.ndarray, adjacency: np.ndarray
) -> np.ndarray:
    """Return, for each row of a tile, the smallest row index in its connected component."""
    roots = np.arange(size, dtype=np.int32)
    previous_roots = None
    while not np.array_equal(roots, previous_roots):
        previous_roots = roots.copy()
        for src, dst, edges in ((left, right, adjacency), (right, left, adjacency.T)):
            np.minimum.at(
                roots,
                roots[src],
                np.where(edges, roots[dst], size).min(axis=1, initial=size),
            )
        roots = roots[roots]
    return roots
