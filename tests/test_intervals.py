"""Test interval operators against a brute-force, day-by-day reference."""

import random
from collections import Counter
from datetime import date, timedelta
from itertools import groupby

import pytest

from covermart.operators.intervals import (
    interval_coverage,
    max_on_days,
    merge_intervals,
)
from tests.support import row_multiset, make_df

KEYS = range(12)


def day(offset):
    return None if offset is None else date(2025, 1, 1) + timedelta(days=offset)


@pytest.fixture(scope="module")
def spans():
    """Return ``(key, start, end, value)`` tuples, including duplicate, empty, reversed and unbounded intervals."""
    rng = random.Random(4)
    starts = [rng.randrange(150) for _ in range(110)]
    lengths = [-2, 0, 1, 1, 3, 8, 16, 70]
    rows = [
        (rng.choice(KEYS), start, start + rng.choice(lengths), rng.randint(-9, 9))
        for start in starts
    ]
    return [
        *rows,
        *rows[:10],
        (0, None, 50, 99),
        (1, 10, None, 99),
        (2, 200, 210, None),
        (2, 210, 220, 1),
    ]


@pytest.fixture(scope="module")
def intervals(spark, spans):
    rows = [(key, day(start), day(end), value) for key, start, end, value in spans]
    return make_df(spark, rows, key="int", start_dt="date", end_dt="date", value="int")


def valid_intervals(spans, key):
    return [
        (s, e, value)
        for k, s, e, value in spans
        if k == key and None not in (s, e) and s < e
    ]


def overlap_count_by_day(spans, key):
    return Counter(
        offset
        for start, end, _ in valid_intervals(spans, key)
        for offset in range(start, end)
    )


def test_merge_intervals_returns_contiguous_date_ranges(spans, intervals):
    expected = []
    for key in KEYS:
        previous_end = None
        for _, island in groupby(
            enumerate(sorted(overlap_count_by_day(spans, key))),
            lambda pair: pair[1] - pair[0],
        ):
            days = [offset for _, offset in island]
            version_count = sum(
                start in days for start, _, _ in valid_intervals(spans, key)
            )
            gap_days = None if previous_end is None else days[0] - previous_end
            previous_end = days[-1] + 1
            expected.append(
                (key, day(days[0]), day(previous_end), version_count, gap_days)
            )
    assert row_multiset(merge_intervals(intervals, ["key"])) == Counter(expected)


def test_interval_coverage_counts_overlap_and_gap_days(spans, intervals):
    expected = []
    for key in KEYS:
        counts = overlap_count_by_day(spans, key)
        overlap_days = sum(count > 1 for count in counts.values())
        expected.append(
            (
                key,
                len(valid_intervals(spans, key)),
                overlap_days,
                max(counts) - min(counts) + 1 - len(counts),
            )
        )
    assert row_multiset(interval_coverage(intervals, ["key"])) == Counter(expected)


@pytest.mark.parametrize("days_per_key", [1, 2, 5, 240])
def test_max_on_days_returns_max_value_valid_on_each_day(
    spark, spans, intervals, days_per_key
):
    rng = random.Random(days_per_key)
    points = [
        (key, offset)
        for key in [*KEYS, 99]
        for offset in rng.sample(range(-5, 235), days_per_key)
    ]

    def get_expected_max(key, offset):
        values = [
            value
            for s, e, value in valid_intervals(spans, key)
            if s <= offset < e and value is not None
        ]
        return max(values, default=None)

    days_df = make_df(
        spark, [(key, day(offset)) for key, offset in points], key="int", day="date"
    )
    expected = Counter(
        (key, day(offset), get_expected_max(key, offset)) for key, offset in points
    )
    assert (
        row_multiset(max_on_days(days_df, intervals, "key", "day", ["value"]))
        == expected
    )
