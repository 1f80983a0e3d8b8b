"""Equi-joins that stay parallel when the join key is skewed.

``spread_join`` joins two inputs and leaves skew handling to adaptive query execution (AQE). ``star_join``
joins many inputs on one key, where a few rows per side can cause a large fan-out. AQE sees only the
small inputs, so ``star_join`` counts the rows itself. Both return the same rows as a plain join.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit, struct

from covermart.operators.copies import (
    COPIES,
    collapse,
    with_copies,
    join_counted,
    value_columns,
)
from covermart.operators.partitions import (
    KeyDistribution,
    repartition_by_size,
    reduce_by,
    num_tasks_for_rows,
)
from covermart.operators.reshape import union_all, unused_name
from covermart.sources.scratch import ScratchSpace

# A hot key is split until each salt produces at most roughly this many joined rows.
ROWS_PER_SALT = 10_000

# A join strategy: takes the left input, right input, join key and join type.
Join = Callable[[DataFrame, DataFrame, str, str], DataFrame]


@dataclass(frozen=True)
class JoinSide:
    """An input to ``star_join``, its join type, and whether it is known to have one row per key."""

    rows: DataFrame
    how: str = "inner"
    unique: bool = False


def spread_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform ``left.join(right, on, how)`` with a plan that always lets AQE split a hot key.

    Spark splits a skewed partition only if both inputs come straight from a shuffle and no later
    step relies on the join's partitioning. That rules out an input that was just grouped or joined
    by the same key, which is the usual case here. Joining on one more column, derived from the key
    and dropped afterwards, meets both conditions. Small inputs are still broadcast automatically.

    An inner join may be skewed on either side; a left, semi or anti join only on the left.
    """
    keys = [on] if isinstance(on, str) else list(on)
    extra_key = unused_name("lane", left, right)
    key_expr = f"hash({keys[0]}) & 1 AS {extra_key}"
    return (
        left.selectExpr("*", key_expr)
        .join(right.selectExpr("*", key_expr), [*keys, extra_key], how)
        .drop(extra_key)
    )


def sized_join(key_stats: KeyDistribution) -> Join:
    """Return a join strategy that sizes partitions from ``key_stats``, the left input's key distribution.

    The right input should have few rows per key. Later joins and aggregations on the same key can reuse
    the left partitioning. Falls back to ``spread_join`` if any key is skewed.
    """

    def join(left: DataFrame, right: DataFrame, on: str, how: str) -> DataFrame:
        # A computed key forces a shuffle, so upstream aggregations never share a task with the join.
        rekeyed = right.withColumn(on, greatest(on, on))
        return repartition_by_size(left, key_stats.rows, on).join(
            repartition_by_size(rekeyed, key_stats.rows, on), on, how
        )

    return spread_join if key_stats.crowded else join


def star_join(
    hub: DataFrame,
    key: str,
    sides: Sequence[JoinSide],
    scratch: ScratchSpace | None = None,
    distinct_inputs: bool = False,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Join each of ``sides`` to ``hub``, returning rows with ``copies``. Inputs must share only ``key``.

    Inputs that can cause fan-out are read once, staged in one ``scratch`` table, and counted by key.
    If the join would output more rows than they contain, or one key would exceed ``rows_per_salt``,
    duplicates are collapsed, unless ``distinct_inputs`` is set. Where the product of a key's row counts
    is still large, its inputs are split into shards, and each combination of shards is a salt (Afrati and
    Ullman, 2010). The counts are exact, and any number of keys can be split.
    """
    scratch = scratch or ScratchSpace(hub.sparkSession)
    fanout_inputs = {0: with_copies(hub)}
    for index, side in enumerate(sides, start=1):
        if not side.unique:
            fanout_inputs[index] = with_copies(side.rows).filter(f"{key} IS NOT NULL")
    staged = union_all(
        df.selectExpr("*", f"{i} AS _input") for i, df in fanout_inputs.items()
    )
    staged = scratch.store(staged, "inputs")
    key_sizes, stats = _compute_join_stats(staged, key, sides)
    if not distinct_inputs and (
        stats.joined > stats.rows or stats.largest > rows_per_salt
    ):
        staged = scratch.store(
            reduce_by(staged, value_columns(staged), collapse), "collapsed"
        )
        key_sizes, stats = _compute_join_stats(staged, key, sides)
    inputs = [
        (
            staged.filter(f"_input = {i}").select(fanout_inputs[i].columns)
            if i in fanout_inputs
            else df
        )
        for i, df in enumerate([hub, *(side.rows for side in sides)])
    ]

    if stats.largest > rows_per_salt:
        splits = scratch.store(
            _plan_skew_splits(key_sizes, key, len(inputs), rows_per_salt), "splits"
        )
        return _chain_salted_joins(
            inputs, sides, key, splits, num_tasks_for_rows(hub.sparkSession, stats.rows)
        )
    return _chain_hash_joins(inputs, sides, key, stats.rows)


def _compute_join_stats(
    staged: DataFrame, key: str, sides: Sequence[JoinSide]
) -> tuple[DataFrame, Row]:
    """Return per-key input ``sizes`` and ``joined`` counts, plus overall ``rows``, ``joined``, ``largest``."""
    unique_flags = [False, *(side.unique for side in sides)]
    count_cols = {
        i: f"_rows{i}" for i, is_unique in enumerate(unique_flags) if not is_unique
    }
    indicators = staged.selectExpr(
        key, *(f"IF(_input = {i}, 1L, 0L) AS {name}" for i, name in count_cols.items())
    )
    sum_exprs = [F.sum(name).alias(name) for name in count_cols.values()]
    size_exprs = [
        "1L" if is_unique else f"greatest({count_cols[i]}, 1)"
        for i, is_unique in enumerate(unique_flags)
    ]
    key_sizes = reduce_by(
        indicators, [key], lambda df: df.groupBy(key).agg(*sum_exprs)
    ).selectExpr(
        key,
        f"array({', '.join(size_exprs)}) AS sizes",
        f"1D * {' * '.join(size_exprs)} AS joined",
        f"{' + '.join(count_cols.values())} AS rows",
    )
    stat_exprs = {
        "rows": "sum(rows)",
        "joined": "sum(joined)",
        "largest": "max(joined)",
    }
    stats = key_sizes.selectExpr(
        *(f"coalesce({expr}, 0) AS {name}" for name, expr in stat_exprs.items())
    )
    return key_sizes, stats.first()


def _chain_hash_joins(
    inputs: Sequence[DataFrame], sides: Sequence[JoinSide], key: str, num_rows: int
) -> DataFrame:
    """Chain shuffle hash joins sized for ``num_rows`` counted rows. Only those rows go on the build side.

    Unique sides are not counted, so they are joined first, as the probe side. They cannot enlarge the hub.
    """
    joined = repartition_by_size(with_copies(inputs[0]), num_rows, key)
    for df, side in sorted(zip(inputs[1:], sides), key=lambda pair: not pair[1].unique):
        repartitioned = repartition_by_size(df, num_rows, key)
        if side.unique:
            joined = join_counted(
                joined.hint("shuffle_hash"), repartitioned, key, side.how
            )
        else:
            joined = join_counted(
                joined, repartitioned.hint("shuffle_hash"), key, side.how
            )
    value_cols = (name for df in inputs for name in value_columns(df) if name != key)
    return joined.select(key, *value_cols, COPIES)


def _plan_skew_splits(
    key_sizes: DataFrame, key: str, num_inputs: int, rows_per_salt: int
) -> DataFrame:
    """Return each skewed ``_key``, with the cumulative products of its shard counts as ``_strides``."""
    # Small inputs stay unsplit; the others get equally sized shards that fit the remaining row budget.
    nth_root = "pow(state.room, 1 / state.inputs)"
    rows_per_shard = f"""aggregate(
        sort_array(sizes),
        struct(double({rows_per_salt}) AS room, {num_inputs} AS inputs, 1D AS rows),
        (state, size) -> struct(state.room / least(size, {nth_root}), state.inputs - 1, {nth_root}),
        state -> state.rows)"""
    strides = """aggregate(
        sizes, array(1L), (so_far, size) -> array_append(so_far, array_max(so_far) * ceil(size / rows)))"""
    return (
        key_sizes.filter(f"joined > {rows_per_salt}")
        # Wrap the key in a struct so the null key of unmatched hub rows is split like any other.
        .selectExpr(
            f"struct({key}) AS _key", "sizes", f"{rows_per_shard} AS rows"
        ).selectExpr("_key", f"{strides} AS _strides")
    )


def _chain_salted_joins(
    inputs: Sequence[DataFrame],
    sides: Sequence[JoinSide],
    key: str,
    splits: DataFrame,
    min_partitions: int,
) -> DataFrame:
    """Join on the key and a salt. Salts are derived from row content, so task retries are deterministic."""
    conf = splits.sparkSession.conf
    initial_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    num_partitions = max(
        min_partitions,
        int(initial_partitions or conf.get("spark.sql.shuffle.partitions")),
    )

    def stride_expr(index: int) -> str:
        return f"coalesce(_strides[{index}], 1)"

    def num_shards_expr(index: int) -> str:
        return f"({stride_expr(index + 1)} DIV {stride_expr(index)})"

    def salt_input(index: int) -> DataFrame:
        """Add a salt with one digit per input: hash a row for its own digit, replicate it over the rest."""
        df, stride = inputs[index], stride_expr(index)
        shard = (
            f"pmod(xxhash64({', '.join(value_columns(df))}), {num_shards_expr(index)})"
        )
        other_shards = f"explode(sequence(0L, {stride_expr(len(inputs))} DIV {num_shards_expr(index)} - 1)) AS _others"
        salt = f"(_others DIV {stride} * {num_shards_expr(index)} + {shard}) * {stride} + _others % {stride} AS _salt"
        with_strides = spread_join(
            df.withColumn("_key", struct(key)), splits, "_key", "left"
        )
        replicated = with_strides.selectExpr("*", other_shards).selectExpr(
            *df.columns, "_strides", salt
        )
        # The inputs may be small, so Spark may broadcast any of them, and would coalesce their partitions
        # without an explicit count. Repartitioning every input keeps the salts distributed in either case.
        return replicated.repartition(num_partitions, key, "_salt")

    joined = salt_input(0)
    for index, side in enumerate(sides, start=1):
        side_df = salt_input(index).drop("_strides").withColumn("_found", lit(True))
        joined = join_counted(joined, side_df, [key, "_salt"], side.how)
        # An empty shard of a split input must not be mistaken for an unmatched key.
        joined = joined.filter(f"_found OR {num_shards_expr(index)} = 1").drop("_found")
    return joined.drop("_salt", "_strides")
