"""The reporting period of a run, and month arithmetic helpers."""

from __future__ import annotations

import calendar
from dataclasses import dataclass
from datetime import date

HORIZON_YEARS = 5


def month_id_of(day: date) -> int:
    """Return the month of ``day`` as a yyyyMM integer."""
    return day.year * 100 + day.month


def shift_month(month_id: int, months: int) -> int:
    """Add ``months``, which may be negative, to ``month_id``."""
    year, month = divmod(month_id // 100 * 12 + month_id % 100 - 1 + months, 12)
    return year * 100 + month + 1


def month_end(month_id: int) -> date:
    """Return the last day of the month."""
    year, month = divmod(month_id, 100)
    if not (1 <= month <= 12 and date.min.year <= year <= date.max.year):
        raise ValueError(f"{month_id} is not a month in the form yyyyMM")
    return date(year, month, calendar.monthrange(year, month)[1])


def month_span(first_month: int, last_month: int) -> list[int]:
    """Return the month IDs from ``first_month`` to ``last_month``, inclusive."""
    start = month_end(first_month)
    end = month_end(last_month)
    if start > end:
        raise ValueError(
            f"the first month {first_month} is after the last month {last_month}"
        )
    num_months = (end.year - start.year) * 12 + end.month - start.month + 1
    return [shift_month(first_month, offset) for offset in range(num_months)]


def add_months_eom(day: date, months: int) -> date:
    """Add months to a date, preserving month ends: 30 April minus one month is 31 March."""
    target_month_end = month_end(shift_month(month_id_of(day), months))
    if day == month_end(month_id_of(day)):
        return target_month_end
    return target_month_end.replace(day=min(day.day, target_month_end.day))


@dataclass(frozen=True)
class Period:
    """A run's reporting period: a snapshot at ``as_of`` with a lookback window starting at ``horizon``."""

    as_of: date
    horizon: date

    def __post_init__(self) -> None:
        if self.horizon >= self.as_of:
            raise ValueError(
                f"the horizon {self.horizon} must precede the as-of date {self.as_of}"
            )

    @classmethod
    def ending(cls, as_of: date, horizon_years: int = HORIZON_YEARS) -> Period:
        """Create a period ending on ``as_of`` whose horizon is the same day ``horizon_years`` earlier."""
        horizon_month_end = month_end(
            shift_month(month_id_of(as_of), -12 * horizon_years)
        )
        return cls(
            as_of, horizon_month_end.replace(day=min(as_of.day, horizon_month_end.day))
        )

    @property
    def month_id(self) -> int:
        return month_id_of(self.as_of)

    @property
    def month_ago(self) -> date:
        """The as-of date of the previous run, and the exclusive start of the last-month window."""
        return add_months_eom(self.as_of, -1)

    @property
    def month_days(self) -> int:
        return (self.as_of - self.month_ago).days

    @property
    def cap(self) -> int:
        """The lookback length in days: the upper bound on recency, and its default if there is no event."""
        return (self.as_of - self.horizon).days

    def month(self, offset: int) -> int:
        """Return the month ID ``offset`` months from the as-of month."""
        return shift_month(self.month_id, offset)

    def shifted(self, months: int) -> Period:
        """Return a new period with both dates shifted by ``months``."""
        return Period(
            add_months_eom(self.as_of, months), add_months_eom(self.horizon, months)
        )


# Reporting period used by the named queries when the caller does not pass one.
DEFAULT_PERIOD = Period.ending(date(2025, 4, 30))
