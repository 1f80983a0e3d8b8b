"""Column expressions that convert conditions and labels to 0/1 flags for aggregation."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr, when


def is_one_of(column: str, values: Iterable[str | int]) -> str:
    """Build a SQL ``IN`` predicate that matches ``column`` exactly against ``values``."""

    def to_sql_literal(value: str | int) -> str:
        if isinstance(value, int):
            return str(value)
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"

    return f"{column} IN ({', '.join(map(to_sql_literal, values))})"


def flag(condition: Column | str) -> Column:
    """Return 1 if the condition (a Column or SQL string) is true, or 0 if it is false or null."""
    if isinstance(condition, str):
        return expr(f"IF({condition}, 1, 0)")
    return when(condition, 1).otherwise(0)


def flags(conditions: Mapping[str, str]) -> list[Column]:
    """Build one flag column per SQL condition, aliased to its key."""
    return [
        expr(f"IF({condition}, 1, 0) AS {name}")
        for name, condition in conditions.items()
    ]


def label_flags(
    column: str, labels_by_flag: Mapping[str, Sequence[str | int]]
) -> list[Column]:
    """Build one flag column per entry, set when ``column`` exactly matches one of the entry's labels."""
    return flags(
        {name: is_one_of(column, labels) for name, labels in labels_by_flag.items()}
    )
