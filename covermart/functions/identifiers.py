"""Column expressions for parsing contract numbers and national ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, instr, left, lit, replace, when

# The 1-based position of a contract number's first dash determines whether it groups digits or starts a suffix.
GROUPING_DASH_POSITION = 4
SUFFIX_DASH_POSITIONS = (10, 11)


def normalize_number(number: Column | str) -> Column:
    """Normalize a contract number to the format used by the insurer's feeds.

    Strips the dashes from ``123-456-78`` and the suffix from ``123456789-01``. Other numbers are
    unchanged, including whitespace and leading zeros. Normalization is idempotent.
    """
    number = col(number) if isinstance(number, str) else number
    first_dash = instr(number, "-")
    return (
        when(first_dash == GROUPING_DASH_POSITION, replace(number, lit("-")))
        .when(first_dash.isin(*SUFFIX_DASH_POSITIONS), left(number, first_dash - 1))
        .otherwise(number)
    )


def age_from_id(national_id: str, year: int) -> Column:
    """Derive the age in ``year`` from a national id's two-digit birth year prefix, or null if it has none.

    Assumes the most recent matching birth year, so ages range from 0 to 99.
    """
    birth_year = f"IF({national_id} RLIKE '^[0-9]{{2}}', try_cast(left({national_id}, 2) AS INT), NULL)"
    return expr(f"pmod({year} - {birth_year}, 100)")
