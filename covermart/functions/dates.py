"""Column expressions for validity intervals, feed dates and month keys."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import expr, month, year

# Name prefix of the columns generated by ``day_bitmask_sql``.
DAY_BITMASK_PREFIX = "_days_of_"


def holds_on(day: date) -> str:
    """Build a SQL predicate for row versions valid on ``day``. Versions with a null bound never match."""
    return f"start_dt <= DATE'{day}' AND end_dt > DATE'{day}'"


def valid_on(*days: date) -> Column:
    """Match row versions that are valid on any of ``days``."""
    return expr(" OR ".join(map(holds_on, days)))


def day_bitmask_sql(name: str, days: Sequence[date]) -> list[str]:
    """Build SQL for a bitmask of the ``days`` on which a row version is valid. Omitted for a single day."""
    bitmask = " + ".join(
        f"IF({holds_on(day)}, {1 << i}, 0)" for i, day in enumerate(days)
    )
    return [f"{bitmask} AS {DAY_BITMASK_PREFIX}{name}"] if len(days) > 1 else []


def has_valid_interval() -> Column:
    """Match row versions that are valid on at least one day."""
    return expr("start_dt < end_dt")


def parse_compact_date(column: str) -> Column:
    """Parse a yyyyMMdd string. Return null unless it is eight ASCII digits forming a valid date.

    The date is validated with a cast, which is cheaper than a date formatter and does not depend on the
    session's time zone or parser policy.
    """
    iso_date = f"concat(substr({column}, 1, 4), '-', substr({column}, 5, 2), '-', substr({column}, 7, 2))"
    well_formed = f"length({column}) = 8 AND {column} RLIKE '^(?!0000)[0-9]{{8}}'"
    return expr(f"IF({well_formed}, try_cast({iso_date} AS DATE), NULL)")


def compact_date_between(column: str, start: date, end: date) -> Column:
    """Match valid yyyyMMdd strings between ``start`` and ``end``, inclusive.

    These strings sort chronologically, so the range filter uses the raw column to allow predicate pushdown.
    """
    in_range = expr(f"{column} >= '{start:%Y%m%d}' AND {column} <= '{end:%Y%m%d}'")
    return in_range & parse_compact_date(column).isNotNull()


def month_key(day: Column | str) -> Column:
    """Return the month of a date as a yyyyMM integer."""
    return year(day) * 100 + month(day)


def month_number(month_id: str) -> Column:
    """Convert a yyyyMM column to a sequential month index, or null if the month is invalid."""
    is_valid = (
        f"{month_id} BETWEEN 101 AND 999912 AND {month_id} % 100 BETWEEN 1 AND 12"
    )
    return expr(
        f"IF({is_valid}, CAST({month_id} DIV 100 * 12 + {month_id} % 100 AS INT), NULL)"
    )
