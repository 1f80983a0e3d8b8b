"""Global row numbers and running totals, without shuffling the table into a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, monotonically_increasing_id

from covermart.sources.scratch import ScratchSpace

# ``monotonically_increasing_id`` stores the row number within a partition in this many low bits.
_ROW_BITS = 33


def add_sparse_rank(df: DataFrame, order_by: Sequence[str | Column]) -> DataFrame:
    """Range-partition and sort ``df`` by ``order_by``, and add an increasing, non-consecutive ``rank``.

    Range boundaries are resampled on each execution, so materialize the result if it is read more than once.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return sorted_df.withColumn("rank", monotonically_increasing_id())


def range_partition(
    df: DataFrame, order_by: Sequence[str | Column], scratch: ScratchSpace
) -> DataFrame:
    """Sort and materialize ``df``, adding the range partition id ``part`` and the row offset ``place``."""
    partitioned_df = add_sparse_rank(df, order_by).selectExpr(
        "* EXCEPT (rank)",
        f"shiftright(rank, {_ROW_BITS}) AS part",
        f"rank % {1 << _ROW_BITS} AS place",
    )
    return scratch.store(partitioned_df, "ranges")


def add_row_index(
    df: DataFrame, order_by: Sequence[str | Column], scratch: ScratchSpace
) -> DataFrame:
    """Add a consecutive, zero-based ``index`` sorted by ``order_by``, and the range partition id ``part``."""
    partitioned_df = range_partition(df, order_by, scratch)
    # Safe to broadcast: there is one row per shuffle partition, regardless of table size.
    offsets_df = broadcast(_partition_offsets(partitioned_df, lit(1), ()))
    return partitioned_df.join(offsets_df, "part").selectExpr(
        "* EXCEPT (place, before)", "before + place AS index"
    )


def running_total(
    df: DataFrame,
    output_column: str,
    value: Column,
    order_by: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add the inclusive cumulative sum of ``value``, sorted by ``order_by`` within each ``by`` group.

    ``df`` needs a ``part`` column that is non-decreasing in sort order and splits each group into chunks
    that fit in a task. Only the per-part totals are summed sequentially. ``df`` is read twice.
    """
    partition_keys = [*by, "part"]
    window = (
        Window.partitionBy(*partition_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        df.withColumn(output_column, F.sum(value).over(window))
        .join(_partition_offsets(df, value, by), partition_keys)
        .withColumn(output_column, col(output_column) + col("before"))
        .drop("before")
    )


def _partition_offsets(df: DataFrame, value: Column, by: Sequence[str]) -> DataFrame:
    totals_df = df.groupBy(*by, "part").agg(F.sum(value).alias("total"))
    cumulative_total = F.sum("total").over(Window.partitionBy(*by).orderBy("part"))
    return totals_df.select(
        *by, "part", (cumulative_total - col("total")).alias("before")
    )
