"""Test column expressions against hand-computed values. All numbers, IDs and invalid dates are synthetic."""

from datetime import date

import pytest
from pyspark.sql.functions import col, struct

from covermart.functions.arithmetic import (
    greatest_strict,
    least_strict,
    ratio_or_zero,
    rounded_quotient,
)
from covermart.functions.dates import (
    parse_compact_date,
    compact_date_between,
    month_number,
    valid_on,
)
from covermart.functions.flags import flag, label_flags
from covermart.functions.identifiers import age_from_id, normalize_number
from tests.support import make_df, settings


def evaluate(spark, expression, inputs, **columns):
    rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
    return dict(
        zip(
            inputs,
            (
                row[0]
                for row in make_df(spark, rows, **columns).select(expression).collect()
            ),
        )
    )


@pytest.fixture(params=[True, False], ids=["ansi", "lenient"], autouse=True)
def ansi_mode(request, spark):
    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


def test_parse_compact_date_accepts_only_valid_yyyymmdd(spark):
    invalid = [
        "20250431",
        "20230229",
        "15000229",
        "00000000",
        "00000101",
        "2025-04-15",
        "2025041",
        "",
        None,
    ]
    padded = ["20250415 ", " 2025041", "20250415\n", "+2025041", "２０２５０４１５"]
    expected = {
        "20250415": date(2025, 4, 15),
        "20240229": date(2024, 2, 29),
    } | dict.fromkeys(invalid + padded)
    assert (
        evaluate(spark, parse_compact_date("text"), expected, text="string") == expected
    )


def test_compact_date_between_is_inclusive_and_excludes_invalid_dates(spark):
    in_range = flag(compact_date_between("text", date(2025, 3, 31), date(2025, 4, 30)))
    excluded = ["20250330", "20250399", "2025041x", "20250501", None]
    expected = {"20250331": 1, "20250430": 1} | dict.fromkeys(excluded, 0)
    assert evaluate(spark, in_range, expected, text="string") == expected


def test_valid_on_includes_start_date_and_excludes_end_date(spark):
    expected = {
        ("2025-04-30", "2025-05-01"): 1,
        ("2025-01-01", "2025-04-30"): 0,
        ("2025-01-01", None): 0,
        (None, "2999-12-31"): 0,
    }
    is_valid = flag(valid_on(date(2025, 4, 30)))
    assert (
        evaluate(spark, is_valid, expected, start_dt="date", end_dt="date") == expected
    )


def test_month_number_is_consecutive_across_years(spark):
    months = [202412, 202501, 202413, 202500, -202501, None]
    numbers = evaluate(spark, month_number("month"), months, month="int")
    assert numbers.pop(202501) - numbers.pop(202412) == 1
    assert set(numbers.values()) == {None}


def test_normalize_number_depends_on_first_dash_position(spark):
    expected = {
        "0012345678": "0012345678",
        "123-456-78": "12345678",
        "123456789-01": "123456789",
        "1234567890-1-2": "1234567890",
        "12345678901-1": "12345678901-1",
        "12-345": "12-345",
        "žšč-1 ": "žšč1 ",
        "": "",
        None: None,
    }
    assert (
        evaluate(spark, normalize_number("number"), expected, number="string")
        == expected
    )
    normalized_twice = normalize_number(normalize_number("number"))
    assert evaluate(spark, normalized_twice, expected, number="string") == expected


def test_age_from_id_wraps_at_100_and_requires_two_digits(spark):
    expected = {
        "2501": 0,
        "1301": 12,
        "0701": 18,
        "60": 65,
        "2601": 99,
        "7": None,
        "-5": None,
        " 5": None,
    }
    assert evaluate(spark, age_from_id("id", 2025), expected, id="string") == expected


def test_rounded_quotient_rounds_half_away_from_zero(spark):
    expected = {
        (120, 10): 12,
        (120, 48): 3,
        (-120, 48): -3,
        (119.99, 48): 2,
        (120, 0): None,
        (None, 1): None,
    }
    column_types = {"a": "decimal(18,2)", "b": "decimal(18,2)"}
    assert (
        evaluate(spark, rounded_quotient("a", "b"), expected, **column_types)
        == expected
    )


def test_strict_least_and_greatest_propagate_nulls_and_ratio_defaults_to_zero(spark):
    a, b = col("a"), col("b")
    results = struct(least_strict(a, b), greatest_strict(a, b), ratio_or_zero(a, b))
    expected = {(1, 2): (1, 2, 0.5), (3, 0): (0, 3, 0.0), (1, None): (None, None, 0.0)}
    assert evaluate(spark, results, expected, a="int", b="int") == expected


def test_label_flags_require_exact_match(spark):
    (europe_flag,) = label_flags("label", {"europe": ["Európa"]})
    expected = {"Európa": 1, "Európa": 0, "európa": 0, "Európa ": 0, None: 0}
    assert evaluate(spark, europe_flag, expected, label="string") == expected
