"""Operators on half-open date intervals ``[start_dt, end_dt)``.

None of them cross-joins a key's intervals with each other or with its days. Intervals are aggregated
by date first, so the work per key is bounded by the date range rather than the row count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, datediff, expr, lag, lead, lit

from covermart.functions.dates import has_valid_interval
from covermart.operators.joins import spread_join
from covermart.operators.partitions import reduce_by


def _boundaries(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each boundary ``day``, the number of intervals ``opened`` on it, and the overlap ``depth``."""

    def sum_by_day(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys, "day").agg(
            expr("sum(opened) AS opened"), expr("sum(step) AS step")
        )

    endpoints = "stack(2, start_dt, 1L, 1L, end_dt, 0L, -1L) AS (day, opened, step)"
    deltas = reduce_by(
        intervals.filter(has_valid_interval()).selectExpr(*keys, endpoints),
        keys,
        sum_by_day,
    )
    return deltas.withColumn("depth", F.sum("step").over(_cumulative_window(keys)))


def _cumulative_window(keys: Sequence[str]):
    return (
        Window.partitionBy(*keys)
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def merge_intervals(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge overlapping or adjacent intervals for each key.

    Returns ``period_start``, ``period_end``, the number of ``versions`` merged, and the ``gap_days``
    since the key's previous period.
    """
    starts_period = expr("IF(depth = step, 1, 0)")
    numbered = _boundaries(intervals, keys).withColumn(
        "period", F.sum(starts_period).over(_cumulative_window(keys))
    )
    periods = numbered.groupBy(*keys, "period").agg(
        F.min("day").alias("period_start"),
        F.max("day").alias("period_end"),
        F.sum("opened").alias("versions"),
    )
    previous_end = lag("period_end").over(Window.partitionBy(*keys).orderBy("period"))
    return periods.withColumn("gap_days", datediff("period_start", previous_end)).drop(
        "period"
    )


def interval_coverage(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count each key's ``versions``, ``overlap_days`` (covered twice or more) and interior ``gap_days``."""
    next_boundary = lead("day").over(Window.partitionBy(*keys).orderBy("day"))
    return (
        _boundaries(intervals, keys)
        .withColumn("days", coalesce(datediff(next_boundary, "day"), lit(0)))
        .groupBy(*keys)
        .agg(
            expr("sum(opened) AS versions"),
            expr("sum(IF(depth > 1, days, 0)) AS overlap_days"),
            expr("sum(IF(depth = 0, days, 0)) AS gap_days"),
        )
    )


def max_on_days(
    days: DataFrame,
    intervals: DataFrame,
    key: str,
    day_col: str,
    value_cols: Sequence[str],
) -> DataFrame:
    """For each distinct row of ``days``, add the maxima of ``value_cols`` over intervals containing its day.

    This is a range join implemented as an equi-join. A key's days are binned into blocks of 1, 2, 4, ...
    days. An interval emits its values to its first and last whole block of each size, which together cover
    it; a day looks up the one block of each size that contains it. Intervals are first clipped to the span
    of their key's days, so a key with one day has one block. Keys and days must not be null.
    """
    spans = days.groupBy(key).agg(
        expr(f"min({day_col}) AS _origin"),
        expr(f"datediff(max({day_col}), min({day_col})) + 1 AS _length"),
    )
    max_exprs = [F.max(name).alias(name) for name in value_cols]

    def explode_levels(length: str) -> str:
        return f"explode(sequence(0, length(bin({length})) - 1)) AS _level"

    blocks = (
        spread_join(intervals.filter(has_valid_interval()), spans, key)
        .selectExpr(
            key,
            *value_cols,
            "greatest(datediff(start_dt, _origin), 0) AS _from",
            "least(datediff(end_dt, _origin), _length) AS _to",
        )
        .filter("_from < _to")
        .selectExpr("*", explode_levels("_to - _from"))
        .withColumn("_first", expr("shiftright(_from - 1, _level) + 1"))
        .withColumn("_last", expr("shiftright(_to, _level) - 1"))
        .filter("_first <= _last")
        .selectExpr("*", "explode(array(_first, _last)) AS _block")
        .groupBy(key, "_level", "_block")
        .agg(*max_exprs)
    )
    lookups = (
        spread_join(days, spans, key)
        .selectExpr("*", explode_levels("_length"))
        .selectExpr("*", f"shiftright(datediff({day_col}, _origin), _level) AS _block")
    )
    joined = spread_join(lookups, blocks, [key, "_level", "_block"], "left")
    return joined.groupBy(*days.columns).agg(*max_exprs)
