"""Arithmetic with explicit null and division-by-zero handling, independent of the session's ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, try_divide, when

TOTAL_TYPE = "decimal(28,2)"


def least_strict(left: Column, right: Column) -> Column:
    """Return the smaller value, or null if either is null. Spark's built-in ``least`` skips nulls."""
    return when(left <= right, left).when(left > right, right)


def greatest_strict(left: Column, right: Column) -> Column:
    """Return the larger value, or null if either is null. Spark's built-in ``greatest`` skips nulls."""
    return when(left >= right, left).when(left < right, right)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return the ratio as a double, or 0 if the denominator is 0 or either operand is null."""
    return coalesce(
        try_divide(numerator.cast("double"), denominator.cast("double")), lit(0.0)
    )


def rounded_quotient(dividend: str, divisor: str) -> Column:
    """Divide two decimal columns, rounding half away from zero. Return null if the result is undefined."""
    return expr(f"CAST(round(try_divide({dividend}, {divisor})) AS BIGINT)")


def total(amount: Column | str) -> Column:
    """Aggregate an amount to its exact sum, or 0 if the group has no non-null values."""
    return coalesce(F.sum(amount), lit(0)).cast(TOTAL_TYPE)
