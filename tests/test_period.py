"""Test month arithmetic and reporting period dates."""

from datetime import date

import pytest
from hypothesis import given
from hypothesis import strategies as st

from covermart.period import (
    Period,
    add_months_eom,
    month_end,
    month_id_of,
    month_span,
    shift_month,
)


@pytest.mark.parametrize(
    ("day", "month_earlier"),
    [
        (date(2025, 4, 30), date(2025, 3, 31)),
        (date(2025, 2, 28), date(2025, 1, 31)),
        (date(2024, 2, 28), date(2024, 1, 28)),
        (date(2025, 3, 30), date(2025, 2, 28)),
        (date(2025, 1, 15), date(2024, 12, 15)),
    ],
)
def test_add_months_eom_preserves_month_end(day, month_earlier):
    assert add_months_eom(day, -1) == month_earlier


@given(st.dates(date(1900, 1, 1), date(2900, 1, 1)), st.integers(-600, 600))
def test_add_months_eom_round_trips_month_end(day, months):
    end = month_end(month_id_of(day))
    assert add_months_eom(add_months_eom(end, months), -months) == end
    assert month_id_of(add_months_eom(day, months)) == shift_month(
        month_id_of(day), months
    )


def test_month_span_crosses_year_boundary():
    assert month_span(202411, 202502) == [202411, 202412, 202501, 202502]


def test_period_derives_month_and_cap():
    period = Period.ending(date(2025, 4, 30))
    assert (period.horizon, period.cap) == (date(2020, 4, 30), 1826)
    assert (period.month_id, period.month_days, period.month(-11)) == (
        202504,
        30,
        202405,
    )
    assert period.shifted(-1) == Period(date(2025, 3, 31), date(2020, 3, 31))
    assert Period.ending(date(2024, 2, 29)).horizon == date(2019, 2, 28)


@pytest.mark.parametrize(
    "impossible",
    [
        lambda: month_end(202513),
        lambda: month_span(202505, 202504),
        lambda: Period(date(2025, 4, 30), date(2025, 4, 30)),
    ],
)
def test_invalid_dates_raise_value_error(impossible):
    with pytest.raises(ValueError):
        impossible()
