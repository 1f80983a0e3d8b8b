"""Shuffles sized by row count, so that partition size stays similar for large and small tables.

Spark sizes tasks by compressed bytes. Codes, dates and flags compress to a few bytes per row, so one
task can receive tens of millions of rows, and a high-cardinality aggregation holds them all in memory.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

ROWS_PER_TASK = 250_000
# Up to this many partitions, Spark by default streams rows to shuffle files; above it, Spark buffers them.
STREAMED_PARTITIONS = 200
# Partitions may grow by this factor to keep their count within STREAMED_PARTITIONS.
MAX_GROWTH_FACTOR = 20
# Rows are counted in this many hash buckets of their key, which bounds the memory needed for counting.
BUCKETS = 4_096


def num_tasks_for_rows(spark: SparkSession, rows: int) -> int:
    """Return the number of tasks needed for ``rows`` rows, with at least one per core."""
    target_tasks = math.ceil(rows / ROWS_PER_TASK)
    min_tasks = math.ceil(target_tasks / MAX_GROWTH_FACTOR)
    return max(
        min(target_tasks, STREAMED_PARTITIONS),
        min_tasks,
        spark.sparkContext.defaultParallelism,
    )


def join_size(spark: SparkSession, rows: int) -> int:
    """Return the row count to pass to ``repartition_by_size`` for a join's inputs.

    Spark reshuffles inputs that have fewer partitions than ``spark.sql.shuffle.partitions``.
    """
    min_rows = int(spark.conf.get("spark.sql.shuffle.partitions")) * ROWS_PER_TASK
    return max(rows, min_rows) if rows > ROWS_PER_TASK else rows


def repartition_by_size(
    df: DataFrame, rows: int, *keys: Column | str, in_order: bool = False
) -> DataFrame:
    """Repartition ``df`` on ``keys``, sized for ``rows`` rows: by hash, or by range if ``in_order``.

    If the rows fit in one task, the partition count is left to adaptive query execution.
    """
    count_arg = (
        [num_tasks_for_rows(df.sparkSession, rows)] if rows > ROWS_PER_TASK else []
    )
    return (
        df.repartitionByRange(*count_arg, *keys)
        if in_order
        else df.repartition(*count_arg, *keys)
    )


@dataclass(frozen=True)
class KeyDistribution:
    """A DataFrame's row count (``rows``) and its skewed hash buckets (``crowded``).

    A bucket is skewed if it exceeds the mean bucket size by more than ``ROWS_PER_TASK``.
    """

    rows: int
    keys: Sequence[str]
    crowded: Sequence[int]

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> KeyDistribution:
        """Eagerly count the rows of ``df`` per hash bucket, reading only the ``keys`` columns."""
        bucket_sizes = dict(df.groupBy(_bucket(keys)).count().collect())
        rows = sum(bucket_sizes.values())
        return cls(
            rows,
            keys,
            [
                bucket
                for bucket, size in bucket_sizes.items()
                if size > rows / BUCKETS + ROWS_PER_TASK
            ],
        )

    def is_crowded(self) -> Column:
        """Return a predicate matching rows whose keys fall into a skewed bucket."""
        return _bucket(self.keys).isin(self.crowded)

    def aggregate(
        self, df: DataFrame, agg_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply ``agg_fn`` to ``df`` in partitions of bounded size, assuming ``df`` has this distribution.

        ``agg_fn`` must process each key independently. It may have any number of steps, sharing one shuffle.
        Skewed keys rely on Spark's partial aggregation, so their rows never all land in one task.
        """
        if not self.crowded:
            return agg_fn(repartition_by_size(df, self.rows, *self.keys))
        non_skewed = agg_fn(
            repartition_by_size(df.filter(~self.is_crowded()), self.rows, *self.keys)
        )
        return non_skewed.unionByName(
            repartition_by_size(
                agg_fn(df.filter(self.is_crowded())), self.rows, *self.keys
            )
        )


def _bucket(keys: Sequence[str]) -> Column:
    return pmod(xxhash64(*keys), lit(BUCKETS))


def reduce_by(
    df: DataFrame,
    keys: Sequence[str],
    reduce_fn: Callable[[DataFrame], DataFrame],
    in_order: bool = False,
) -> DataFrame:
    """Apply ``reduce_fn`` to ``df`` in bounded partitions on ``keys``: by hash, or by range if ``in_order``.

    ``reduce_fn`` must group by at least ``keys``, preserve the columns, and accept its own output. Skewed
    keys are also reduced before the shuffle, so their rows never all land in one task. Other keys are
    shuffled once. ``df`` is read more than once, so it should be a scan or a materialised table.
    """
    key_stats = KeyDistribution.of(df, keys)
    if key_stats.crowded:
        df = df.filter(~key_stats.is_crowded()).unionByName(
            reduce_fn(df.filter(key_stats.is_crowded()))
        )
    return reduce_fn(repartition_by_size(df, key_stats.rows, *keys, in_order=in_order))
