"""Duplicate rows, represented as one row with a ``copies`` count.

Sources contain duplicates, and joins multiply them: ten copies on each of four sides produce ten
thousand rows. Counting copies before a join and multiplying the counts represents the same multiset
with one row. Callers that only aggregate never expand it; the others call ``explode_copies`` last.
A DataFrame without the count column is treated as having one copy per row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

COPIES = "copies"
# A row with up to this many copies is exploded as a single chunk.
MIN_CHUNK_SIZE = 1_000


def value_columns(frame: DataFrame) -> list[str]:
    """Return all column names except ``copies``."""
    return [name for name in frame.columns if name != COPIES]


def with_copies(frame: DataFrame) -> DataFrame:
    """Add a ``copies`` column set to 1, unless it already exists."""
    return (
        frame if COPIES in frame.columns else frame.selectExpr("*", f"1L AS {COPIES}")
    )


def collapse(frame: DataFrame) -> DataFrame:
    """Deduplicate rows and sum their ``copies``. Counts are partially aggregated before the shuffle."""
    return (
        with_copies(frame)
        .groupBy(*value_columns(frame))
        .agg(expr(f"sum({COPIES}) AS {COPIES}"))
    )


def join_counted(
    left: DataFrame,
    right: DataFrame,
    on: str | list[str],
    how: str = "inner",
    join: Callable[..., DataFrame] = lambda left, right, on, how: left.join(
        right, on, how
    ),
) -> DataFrame:
    """Perform an inner or left equi-join, multiplying the ``copies`` of the two sides."""
    if COPIES not in right.columns:
        return join(with_copies(left), right, on, how)
    joined = join(
        with_copies(left), right.withColumnRenamed(COPIES, "_factor"), on, how
    )
    return joined.selectExpr(
        f"* EXCEPT ({COPIES}, _factor)", f"{COPIES} * coalesce(_factor, 1) AS {COPIES}"
    )


def explode_copies_locally(frame: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times without a shuffle. Use when counts are bounded by a small table."""
    return frame.selectExpr("*", f"explode(sequence(1L, {COPIES})) AS _copy").drop(
        COPIES, "_copy"
    )


def explode_copies(frame: DataFrame, least_chunk: int = MIN_CHUNK_SIZE) -> DataFrame:
    """Repeat each row ``copies`` times, distributing large counts across partitions in chunks."""
    return number_copies(frame, "_copy", least_chunk).drop("_copy")


def number_copies(
    frame: DataFrame, index_col: str, least_chunk: int = MIN_CHUNK_SIZE
) -> DataFrame:
    """Repeat each row ``copies`` times, with each copy's zero-based index in ``index_col``.

    Chunk size grows with the square root of the count, keeping both the number and size of chunks small.
    Under adaptive query execution the single shuffle becomes a rebalance, which also splits partitions
    skewed by duplicate rows that were never collapsed.
    """
    chunk_size = f"greatest({least_chunk}L, bigint(sqrt({COPIES})))"
    partition_cols = [*value_columns(frame), "_done"]
    copy_indices = f"sequence(_done, least(_done + {chunk_size}, {COPIES}) - 1)"
    return (
        frame.selectExpr(
            "*", f"explode(sequence(0L, {COPIES} - 1, {chunk_size})) AS _done"
        )
        .repartition(*partition_cols)
        .hint("rebalance", *partition_cols)
        .selectExpr(*value_columns(frame), f"explode({copy_indices}) AS {index_col}")
    )
