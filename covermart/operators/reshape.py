"""Unions, pivots and table comparison."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import explode, expr, lit

from covermart.functions.flags import is_one_of
from covermart.operators.partitions import repartition_by_size


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def unused_name(base_name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that is not used in any of ``dfs``, ignoring case."""
    existing_names = {name.lower() for df in dfs for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def empty_dataframe(spark: SparkSession, schema: Mapping[str, str]) -> DataFrame:
    """Create an empty DataFrame with the given column names and types."""
    return spark.range(0).selectExpr(
        *(f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in schema.items())
    )


def pivot_aggregates(
    agg_func: str, value: str, pivot_col: str, codes: Mapping[str, str | int]
) -> list[Column]:
    """Build aggregates that pivot ``agg_func(value)`` into one named column per code in ``pivot_col``.

    Passing these to a regular ``agg`` takes one shuffle, whereas ``GroupedData.pivot`` takes two.
    """
    return [
        expr(
            f"{agg_func}({value}) FILTER (WHERE {is_one_of(pivot_col, [code])}) AS {name}"
        )
        for name, code in codes.items()
    ]


def totals_by_label(
    df: DataFrame, label_col: str, labels: Iterable[str], **metrics: Column
) -> DataFrame:
    """Sum each of ``metrics`` by ``label_col``, with a row of zeros for any of ``labels`` that has no rows."""
    labels_df = df.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(labels))).alias(label_col)
    )
    metrics_df = df.select(
        label_col,
        *(metric.cast("bigint").alias(name) for name, metric in metrics.items()),
    )
    sum_exprs = (expr(f"coalesce(sum({name}), 0) AS {name}") for name in metrics)
    return union_all([metrics_df, labels_df]).groupBy(label_col).agg(*sum_exprs)


def changed_values(
    old_df: DataFrame,
    new_df: DataFrame,
    key: str,
    columns: Sequence[str],
    tolerance: float,
    row_count: int = 0,
) -> DataFrame:
    """Diff the numeric columns of two tables into ``key``, ``column``, ``old_value`` and ``new_value``.

    Both tables must have one row per key; a key missing from one side gets nulls on that side. Doubles
    must differ by more than ``tolerance``. Other types are compared exactly, before the cast to double.
    ``row_count`` determines the number of partitions for the join.
    """
    dtypes = dict(new_df.dtypes)

    def build_diff_expr(name: str) -> str:
        old_col, new_col = f"old.{name}", f"new.{name}"
        is_changed = f"NOT ({old_col} <=> {new_col})"
        if dtypes[name] == "double":
            is_changed = (
                f"coalesce(abs({old_col} - {new_col}) > {tolerance}, {is_changed})"
            )
        diff = f"struct('{name}' AS column, double({old_col}) AS old_value, double({new_col}) AS new_value)"
        return f"IF({is_changed}, {diff}, NULL)"

    def pack_columns(df: DataFrame, name: str) -> DataFrame:
        return repartition_by_size(
            df.selectExpr(key, f"struct({', '.join(columns)}) AS {name}"),
            row_count,
            key,
        )

    return (
        pack_columns(old_df, "old")
        .join(pack_columns(new_df, "new"), key, "full")
        .filter("NOT (old <=> new)")
        .selectExpr(
            key, f"explode(array({', '.join(map(build_diff_expr, columns))})) AS change"
        )
        .filter("change IS NOT NULL")
        .select(key, "change.*")
    )
