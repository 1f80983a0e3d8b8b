"""Declarative feature definitions, and aggregation over a star join without materialising the join."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from covermart.operators.joins import Join, spread_join
from covermart.operators.partitions import KeyDistribution
from covermart.operators.reshape import union_all

SUM = "sum"
MIN = "min"
MAX = "max"
DISTINCT = "count_distinct"
EVERY_ROW = "true"


@dataclass(frozen=True)
class Measure:
    """An aggregate ``function`` of the SQL expression ``value``, over the rows that match ``where``."""

    function: str
    value: str
    where: str = EVERY_ROW

    def column(self, name: str) -> Column:
        """Return the aggregate expression, aliased as ``name``."""
        call_prefix = (
            "count(DISTINCT " if self.function == DISTINCT else f"{self.function}("
        )
        filter_clause = (
            "" if self.where == EVERY_ROW else f"FILTER (WHERE {self.where})"
        )
        return expr(f"{call_prefix}{self.value}) {filter_clause} AS {name}")


@dataclass(frozen=True)
class Feature:
    """An output column, defined by SQL in which ``{0}``, ``{1}``, ... are placeholders for ``measures``."""

    name: str
    data_type: str
    formula: str
    measures: tuple[Measure, ...]

    def sql(self, measure_exprs: Mapping[Measure, str]) -> str:
        """Render the formula as cast and aliased SQL, given the SQL expression for each measure."""
        formula = self.formula.format(
            *(measure_exprs[measure] for measure in self.measures)
        )
        return f"CAST({formula} AS {self.data_type}) AS {self.name}"


def name_measures(features: Iterable[Feature], prefix: str) -> dict[Measure, str]:
    """Assign a column name to each distinct measure, so measures shared by features are computed once."""
    unique_measures = dict.fromkeys(
        measure for feature in features for measure in feature.measures
    )
    return {
        measure: f"{prefix}_{index}" for index, measure in enumerate(unique_measures)
    }


def aggregate(
    df: DataFrame, group_by: Sequence[str], measures: Mapping[Measure, str]
) -> DataFrame:
    """Compute named measures per group."""
    return df.groupBy(*group_by).agg(
        *(measure.column(name) for measure, name in measures.items())
    )


@dataclass(frozen=True)
class Star:
    """A star join: ``hub`` left-joined to all named ``sides`` on ``key``, unioned with ``extras``.

    Sides must contain no nulls and share no column except the join key. Where a side has no match, or an
    extra row lacks a column, the column takes its value from ``defaults``, or else 0. ``distinct_sides``
    deduplicates each side. ``census`` is the sides' key distribution, used to size the partitions that
    pre-aggregate them, and ``join`` joins those aggregates to the hub.
    """

    hub: DataFrame
    sides: Mapping[str, DataFrame]
    key: str
    defaults: Mapping[str, int]
    extras: Sequence[DataFrame] = ()
    distinct_sides: bool = False
    census: KeyDistribution | None = None
    join: Join = spread_join

    def aggregate(
        self,
        group_by: Sequence[str],
        measures: Mapping[Measure, str],
        group_stats: KeyDistribution | None = None,
    ) -> DataFrame:
        """Compute sums, minima and maxima over the joined rows, scanning each input only once.

        A key with 1,000 rows on each of three sides fans out to a billion rows. To avoid that, each side
        is pre-aggregated by key, and a sum is then multiplied by the row counts of the other sides.
        A measure's value is a column of one side or an expression over the hub; its filter and
        ``group_by`` reference hub columns. A sum over a side that no row of the group matched is null.
        ``group_stats`` sizes the partitions of the final aggregation, and the result keeps that partitioning.
        """
        side_measures = [
            measure for measure in measures if measure.value in self._side_of
        ]
        referenced_sides = {self._side_of[measure.value] for measure in side_measures}
        # Every side's fan-out affects a sum, but a min or max depends only on the side it references.
        has_sum = any(measure.function == SUM for measure in measures)
        sides = [name for name in self.sides if has_sum or name in referenced_sides]
        rewritten_measures = {
            self._folded(measure): name for measure, name in measures.items()
        }

        def aggregate_groups(df: DataFrame) -> DataFrame:
            return aggregate(df, group_by, rewritten_measures)

        df = self._folded_rows(
            sides, {_partial_column_name(measure): measure for measure in side_measures}
        )
        return (
            group_stats.aggregate(df, aggregate_groups)
            if group_stats
            else aggregate_groups(df)
        )

    @cached_property
    def _side_of(self) -> dict[str, str]:
        side_by_column = {
            column: name for name, side in self.sides.items() for column in side.columns
        }
        side_by_column.pop(self.key, None)
        return side_by_column

    def _folded_rows(
        self, sides: Sequence[str], partials: Mapping[str, Measure]
    ) -> DataFrame:
        """Return hub and extra rows with their partial aggregates and a fan-out weight for each input."""

        def align_schema(extra: DataFrame) -> DataFrame:
            missing_cols = (
                name for name in self.hub.columns if name not in extra.columns
            )
            default_exprs = (
                f"{self.defaults.get(name, 0)} AS {name}" for name in missing_cols
            )
            partial_exprs = (
                f"{m.value} AS {name}"
                for name, m in partials.items()
                if m.value in extra.columns
            )
            return extra.selectExpr("*", *default_exprs, *partial_exprs)

        def weight_expr(source: str) -> str:
            other_counts = (
                f"greatest(_rows_{side}, 1)" for side in sides if side != source
            )
            return f"{' * '.join(['1L', *other_counts])} AS _weight_{source}"

        df = (
            self.join(self.hub, self._by_key(sides, partials), self.key, "left")
            if sides
            else self.hub
        )
        return union_all([df, *map(align_schema, self.extras)]).selectExpr(
            "*", *map(weight_expr, ["hub", *sides])
        )

    def _by_key(
        self, sides: Sequence[str], partials: Mapping[str, Measure]
    ) -> DataFrame:
        """Return one row per key, with each side's row count and partial aggregates."""
        measures = {
            Measure(SUM, "1", f"_of_{side} IS NOT NULL"): f"_rows_{side}"
            for side in sides
        }
        for name, measure in partials.items():
            struct_col = f"_of_{self._side_of[measure.value]}"
            measures[
                Measure(
                    measure.function,
                    f"{struct_col}.{measure.value}",
                    f"{struct_col} IS NOT NULL",
                )
            ] = name

        def pack_side(side: str) -> DataFrame:
            """Pack a side's values into a struct, so they take no space in the other sides' rows."""
            fields = ", ".join(
                name for name, source in self._side_of.items() if source == side
            )
            return self.sides[side].selectExpr(
                self.key, f"struct({fields}) AS _of_{side}"
            )

        def aggregate_by_key(df: DataFrame) -> DataFrame:
            return aggregate(
                df.distinct() if self.distinct_sides else df, [self.key], measures
            )

        df = union_all(map(pack_side, sides)).filter(f"{self.key} IS NOT NULL")
        return (
            self.census.aggregate(df, aggregate_by_key)
            if self.census
            else aggregate_by_key(df)
        )

    def _folded(self, measure: Measure) -> Measure:
        """Rewrite ``measure`` to give the same result over pre-aggregated rows as over the full join."""
        source = self._side_of.get(measure.value, "hub")
        value = (
            f"({measure.value})" if source == "hub" else _partial_column_name(measure)
        )
        if source != "hub" and (
            measure.function != SUM or measure.value in self.defaults
        ):
            value = f"coalesce({value}, {self.defaults.get(measure.value, 0)})"
        if measure.function == SUM:
            # Nearly every weight is 1, and multiplying decimals is slow.
            value = f"IF(_weight_{source} = 1, {value}, {value} * _weight_{source})"
        return replace(measure, value=value)


def _partial_column_name(measure: Measure) -> str:
    return f"_{measure.function}_{measure.value}"
