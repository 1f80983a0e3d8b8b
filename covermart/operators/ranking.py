"""Rank-based row and value selection that avoids sorting an entire group in a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, asc_nulls_first, get, inline, lit, struct

from covermart.operators.copies import COPIES, collapse, with_copies


def best_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    value_cols: Sequence[str],
) -> DataFrame:
    """Return ``keys`` and ``value_cols`` of the first row per key by ``order_by`` (ascending, nulls first).

    Uses an aggregation, so each task shuffles only its top row per key. Remaining ties are broken
    by ``value_cols``, which makes the result independent of input order.
    """
    sort_cols = [column.alias(f"_rank{i}") for i, column in enumerate(order_by)]
    top_rows = df.groupBy(*keys).agg(
        F.min(struct(*sort_cols, *value_cols)).alias("_best")
    )
    return top_rows.select(*keys, *(f"_best.{name}" for name in value_cols))


def select_nth_smallest(
    df: DataFrame, column: str, ranks: Mapping[str, tuple[int, bool]]
) -> DataFrame:
    """Return a (``label``, ``value``) row for each ``label: (n, keep_duplicates)`` entry in ``ranks``.

    The value is the n-th smallest of ``column``, over all rows if ``keep_duplicates`` is true and over
    distinct values otherwise. Nulls sort first. The value is null if there are fewer than n values.
    """
    max_rank = max(n for n, _ in ranks.values())
    value_counts = collapse(with_copies(df).selectExpr(f"{column} AS value", COPIES))
    smallest = value_counts.orderBy(asc_nulls_first("value")).limit(max_rank)
    repeat_expr = f"transform(smallest, s -> array_repeat(s.value, int(least(s.{COPIES}, {max_rank}))))"
    arrays = smallest.selectExpr(
        f"sort_array(collect_list(struct(value, {COPIES}))) AS smallest"
    ).selectExpr("smallest.value AS once", f"flatten({repeat_expr}) AS repeated")
    result_structs = (
        struct(
            lit(label).alias("label"),
            get("repeated" if keep_duplicates else "once", n - 1).alias("value"),
        )
        for label, (n, keep_duplicates) in ranks.items()
    )
    return arrays.select(inline(array(*result_structs)))


def distinct_sample(df: DataFrame, group_col: str, column: str, size: int) -> DataFrame:
    """Sample up to ``size`` distinct non-null values of ``column`` per ``group_col``.

    Values are ordered by hash, so the sample is deterministic and spread over the whole range.
    Spark applies the limit within each task before shuffling by group.
    """
    values = df.select(group_col, column).filter(f"{column} IS NOT NULL").distinct()
    rank_expr = f"row_number() OVER (PARTITION BY {group_col} ORDER BY xxhash64({column}), {column})"
    return (
        values.selectExpr("*", f"{rank_expr} AS _position")
        .filter(f"_position <= {size}")
        .drop("_position")
    )
