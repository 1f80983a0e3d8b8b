"""Handles skewed cells (hash buckets) in embedding dedup, avoiding quadratic work on near-duplicates.

By the triangle inequality, vectors within half the threshold angle of the same pivot are all linked to
each other. Link counts within such a *clique* are derived from its size, so its members only need to be
compared with vectors outside it. The functions take ``nodes``: one row per distinct vector, with columns
``node``, ``copies``, ``sketch``, ``dimension`` and ``cells`` (one cell per hash table).
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from covermart.llm.vectors import as_matrix, l2_normalize
from covermart.operators.joins import spread_join
from covermart.sources.scratch import ScratchSpace

TILE_KEYS = ("dimension", "table", "cell", "low_block", "high_block")

_CELL_KEYS = ["cell", "table", "dimension"]
# Safety margin on clique membership, so that rounding errors cannot link a pair below the threshold.
_MARGIN = 1e-9


def find_skewed_cells(nodes: DataFrame, block_rows: int) -> DataFrame:
    """Return the cells larger than ``block_rows``, with their ``rows`` count and candidate ``pivot``."""
    cells = (
        _explode_cells(nodes)
        .groupBy(*_CELL_KEYS)
        .agg(count("*").alias("rows"), _pivot_by_min_hash("node"))
    )
    return cells.filter(col("rows") > block_rows)


def find_cliques(
    nodes: DataFrame, skewed_cells: DataFrame, threshold: float, scratch: ScratchSpace
) -> DataFrame:
    """Return each member ``node``, its ``clique`` id (the smallest node) and its in-clique ``links`` count.

    Each node is tested against one pivot: the one with the lowest hash among the most frequent pivots of
    its cells. Near-duplicates share most of their cells, so they select the same pivot.
    """
    votes = (
        spread_join(_explode_cells(nodes), skewed_cells, _CELL_KEYS)
        .groupBy("node", "pivot")
        .count()
    )
    votes = votes.withColumn("most", F.max("count").over(Window.partitionBy("node")))
    node_pivots = (
        votes.filter("2 * count >= most")
        .groupBy("node")
        .agg(_pivot_by_min_hash("pivot"))
    )
    pivot_vectors = nodes.selectExpr("node AS pivot", "vector AS centre")
    pairs = spread_join(node_pivots.join(nodes, "node"), pivot_vectors, "pivot")
    cosine = arrow_udf(_cosine_similarities, "double")("vector", "centre")
    near_pivot = pairs.filter(cosine >= math.cos(math.acos(threshold) / 2) + _MARGIN)
    members = scratch.store(near_pivot.select("node", "copies", "pivot"), "members")
    totals = members.groupBy("pivot").agg(
        F.min("node").alias("clique"), F.sum("copies").alias("total")
    )
    linked = spread_join(members, totals, "pivot").filter("total > copies")
    return scratch.store(
        linked.selectExpr("node", "clique", "total - copies AS links"), "cliques"
    )


def assign_tiles(
    nodes: DataFrame, skewed_cells: DataFrame, cliques: DataFrame, block_rows: int
) -> DataFrame:
    """Emit each sketch once per hash table, replicated in skewed cells for each block pair it belongs to.

    If a cell's largest clique (its *core*) exceeds one block, it gets dedicated blocks that are not
    compared with each other. A node outside any clique uses its own id as ``clique``.
    """
    clique_sizes = (
        _explode_cells(nodes.join(cliques, "node"))
        .groupBy(*_CELL_KEYS, "clique")
        .count()
    )
    largest_clique = F.max(struct("count", "clique")).alias("core")
    cores = (
        clique_sizes.filter(col("count") > block_rows)
        .groupBy(*_CELL_KEYS)
        .agg(largest_clique)
    )
    entries = _explode_cells(nodes.join(cliques, "node", "left"))

    core_rows = coalesce("core.count", lit(0))
    core_blocks = ceil(core_rows / block_rows)
    other_blocks = greatest(ceil((col("rows") - core_rows) / block_rows), lit(1))
    in_core = col("clique") == col("core.clique")
    salt = xxhash64("node")
    block = when(in_core, other_blocks + pmod(salt, core_blocks)).otherwise(
        pmod(salt, other_blocks)
    )
    num_partners = when(in_core, other_blocks).otherwise(other_blocks + core_blocks)
    return (
        spread_join(
            entries, skewed_cells.join(cores, _CELL_KEYS, "left"), _CELL_KEYS, "left"
        )
        .withColumn("block", block)
        .withColumn("partner", explode(sequence(lit(0), num_partners - 1)))
        .withColumns(
            {
                "low_block": least("block", "partner"),
                "high_block": greatest("block", "partner"),
            }
        )
        .select(
            *TILE_KEYS,
            "block",
            "node",
            coalesce("clique", "node").alias("clique"),
            "sketch",
        )
    )


def _explode_cells(nodes: DataFrame) -> DataFrame:
    return nodes.select("*", posexplode("cells").alias("table", "cell"))


def _pivot_by_min_hash(node_column: str) -> Column:
    return min_by(node_column, xxhash64(node_column)).alias("pivot")


def _cosine_similarities(ones: pa.Array, others: pa.Array) -> pa.Array:
    dimensions = ones.value_lengths().to_numpy()
    cosines = np.empty(len(ones))
    for dimension in np.unique(dimensions):
        mask = dimensions == dimension
        left, right = (
            l2_normalize(as_matrix(vectors.filter(mask))) for vectors in (ones, others)
        )
        cosines[mask] = (left * right).sum(axis=1)
    return pa.array(cosines)
