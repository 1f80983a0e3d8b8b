"""Builds a generalized suffix array with longest common prefixes (LCP) by distributed prefix doubling.

Each suffix carries the rank of its first ``span`` symbols. Combining it with the rank ``span`` positions
ahead gives a key for a prefix twice as long, and range-sorting the distinct keys gives the new ranks.
One pass can double several times by combining more ranks. A sequence is excluded from later passes once
all its suffixes are fully ranked (Dementiev, Kärkkäinen, Mehnert and Sanders, 2008). Each pass is
checkpointed to a scratch table, so losing an executor recomputes at most one pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    coalesce,
    col,
    lead,
    least,
    lit,
    size,
    when,
    zip_with,
)

from covermart.llm.ordering import add_row_index, add_sparse_rank
from covermart.operators.joins import spread_join
from covermart.operators.reshape import union_all
from covermart.sources.scratch import ScratchSpace


def suffix_array(
    symbols: DataFrame, scratch: ScratchSpace, doublings_per_pass: int = 2
) -> DataFrame:
    """Sort the suffixes of all sequences, comparing them at full length.

    ``symbols`` has one row per symbol, with ``sequence``, ``position`` (consecutive within a sequence),
    ``symbol`` (a long) and ``remaining`` (the length of the suffix starting there). The result adds
    ``index`` (the suffix's sort position), ``part`` (non-decreasing with the index) and ``lcp`` (the
    length of the common prefix with the previous suffix). Equal suffixes are ordered by sequence.
    Other columns pass through.
    """
    fanout = 2**doublings_per_pass
    ranked = symbols.withColumns(
        {
            "rank": col("symbol"),
            "path": array().cast("array<bigint>"),
            "active": lit(True),
        }
    )
    levels, finished = [], []
    while True:
        span = fanout ** len(levels)
        ranked = scratch.store(
            ranked.withColumn("key", _longer_prefix(span, fanout)).drop("rank"), "ranks"
        )
        finished.append(ranked.filter("NOT active").drop("key", "active"))
        active = ranked.filter("active")
        if active.isEmpty():
            break
        levels.append(active.select("sequence", "position", "key"))
        ranked = _rerank(active, span * fanout)

    # Tied suffixes both advance to the next pass, so the per-pass ranks in ``path`` are a valid sort key.
    suffixes = add_row_index(
        union_all(finished), ["path", "sequence", "position"], scratch
    )
    return _with_common_prefixes(suffixes, levels, fanout).select(
        *symbols.columns, "index", "part", "lcp"
    )


def _longer_prefix(span: int, fanout: int) -> Column:
    """Build a key from the ranks of ``fanout`` consecutive spans. Ranks past the end are null and sort first."""
    window = Window.partitionBy("sequence").orderBy("position")
    return array(
        "rank", *(lead("rank", span * step).over(window) for step in range(1, fanout))
    )


def _rerank(suffixes: DataFrame, span: int) -> DataFrame:
    """Rank suffixes by key. Keys are aggregated first, so each shared prefix is sorted only once."""
    key_ranks = add_sparse_rank(suffixes.groupBy("key").count(), ["key"])
    is_tied = (col("count") > 1) & (col("remaining") >= span)
    return (
        spread_join(suffixes, key_ranks, "key")
        .withColumn("path", array_append("path", col("rank")))
        .withColumn("active", F.max(is_tied).over(Window.partitionBy("sequence")))
        .drop("key", "count")
    )


def _with_common_prefixes(
    suffixes: DataFrame, levels: Sequence[DataFrame], fanout: int
) -> DataFrame:
    """Add each suffix's ``lcp`` with its predecessor, working back from the pass where their ranks diverged."""
    predecessors = suffixes.selectExpr(
        "index + 1 AS index",
        "sequence AS other_sequence",
        "position AS other_position",
        "path AS other_path",
    )
    pairs = suffixes.join(predecessors, "index", "left").withColumn(
        "parted", _common_prefix_length("path", "other_path")
    )
    is_identical = col("other_path").isNotNull() & (
        col("parted") == least(size("path"), size("other_path"))
    )
    pairs = pairs.withColumn("lcp", when(is_identical, col("remaining")).otherwise(0))
    pairs = pairs.withColumn("parted", when(is_identical, 0).otherwise(col("parted")))
    pairs = pairs.drop("path", "other_path")

    result = pairs.limit(0)
    for level, keys in reversed(list(enumerate(levels))):
        result = result.unionByName(pairs.filter(col("parted") == level))
        for side in ("", "other_"):
            lookup = keys.toDF(f"{side}sequence", "at", f"{side}key")
            probes = result.withColumn("at", col(f"{side}position") + col("lcp"))
            result = probes.join(lookup, [f"{side}sequence", "at"], "left")
        extended_lcp = col("lcp") + fanout**level * _common_prefix_length(
            "key", "other_key"
        )
        result = result.withColumn("lcp", least(extended_lcp, "remaining")).drop(
            "at", "key", "other_key"
        )
    return result


def _common_prefix_length(left_column: str, right_column: str) -> Column:
    """Return the length of the common prefix of two array columns. Null elements never match."""
    matches = zip_with(
        left_column,
        right_column,
        lambda left, right: coalesce(left == right, lit(False)),
    )
    return coalesce(
        array_position(array_append(matches, False), False) - 1, lit(0)
    ).cast("int")
