"""Check that star aggregation matches a join followed by a group-by, without materializing the join."""

import random

import pytest

from covermart.operators.aggregates import MAX, MIN, SUM, Measure, Star, aggregate
from covermart.operators.ranking import (
    best_per_key,
    distinct_sample,
    select_nth_smallest,
)
from covermart.operators.reshape import changed_values
from tests.support import row_multiset, make_df

MEASURES = {
    Measure(SUM, "1"): "rows",
    Measure(SUM, "premium", "premium > 0"): "premium",
    Measure(SUM, "paid", "premium > 0"): "paid",
    Measure(MAX, "paid"): "most_paid",
    Measure(SUM, "days"): "days",
    Measure(MIN, "days"): "fewest_days",
}


@pytest.mark.parametrize("seed", range(3))
def test_star_aggregate_matches_join_then_aggregate(spark, seed):
    rng = random.Random(seed)

    def make_random_df(num_rows, *columns):
        keys = rng.choices([*range(8), None], k=num_rows)
        rows = [[key, *(rng.randint(-3, 3) for _ in columns)] for key in keys]
        return make_df(spark, rows, key="int", **dict.fromkeys(columns, "int"))

    hub = make_random_df(30, "owner", "premium")
    claims = make_random_df(12, "paid")
    delays = make_random_df(9, "days")
    extra = make_random_df(5, "owner", "premium", "paid")
    joined = (
        hub.join(claims, "key", "left")
        .join(delays, "key", "left")
        .unionByName(extra, True)
    )
    expected = aggregate(joined.fillna({"paid": 0, "days": 99}), ["owner"], MEASURES)
    star = Star(hub, {"claims": claims, "delays": delays}, "key", {"days": 99}, [extra])
    actual = star.aggregate(["owner"], MEASURES)
    assert row_multiset(actual.fillna(0)) == row_multiset(expected.fillna(0))


def test_star_aggregate_does_not_materialize_trillion_row_join(spark):
    hub = make_df(spark, [(1, 7, 2)], key="int", owner="int", premium="int")
    columns = ("paid", "days", "other")
    satellites = {
        name: spark.range(10_000).selectExpr("1 AS key", f"id AS {name}")
        for name in columns
    }
    totals = Star(hub, satellites, "key", {}).aggregate(["owner"], MEASURES).first()
    assert (totals.rows, totals.premium, totals.paid) == (
        10**12,
        2 * 10**12,
        sum(range(10_000)) * 10**8,
    )


def test_best_per_key_sorts_nulls_first_and_breaks_ties_by_value(spark):
    rows = [(1, 5, "a"), (1, None, "b"), (None, 2, "d"), (None, 2, "c")]
    df = make_df(spark, rows, key="int", rank="int", v="string")
    assert set(row_multiset(best_per_key(df, ["key"], [df["rank"]], ["v"]))) == {
        (1, "b"),
        (None, "c"),
    }


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        ([40, 10, 30, 10, 20], {"first": 10, "second row": 10, "third": 30}),
        ([20, None, 10], {"first": None, "second row": 10, "third": 20}),
        ([10], {"first": 10, "second row": None, "third": None}),
        ([], {"first": None, "second row": None, "third": None}),
    ],
)
def test_nth_smallest_ranks_by_distinct_value_or_row(spark, values, expected):
    positions = {"first": (1, False), "second row": (2, True), "third": (3, False)}
    prices_df = make_df(spark, [(value,) for value in values], price="int")
    assert (
        dict(select_nth_smallest(prices_df, "price", positions).collect()) == expected
    )


def test_sample_is_distinct_deterministic_and_complete_for_small_groups(spark):
    rows = [("big", n % 50) for n in range(200)] + [
        ("few", 1),
        ("few", 1),
        ("few", None),
    ]
    df = make_df(spark, rows, g="string", v="int")
    sample = row_multiset(distinct_sample(df, "g", "v", 5))
    assert sum(sample.values()) == len(sample) == 6 and ("few", 1) in sample
    assert row_multiset(distinct_sample(df.repartition(7), "g", "v", 5)) == sample


def test_changed_values_compares_decimals_exactly_and_doubles_with_tolerance(spark):
    def make_snapshot(*rows):
        df = make_df(spark, rows, key="int", amount="decimal(18,2)", mean="string")
        return df.withColumn("mean", df["mean"].cast("double"))

    old_df = make_snapshot(
        (1, "1.00", "0.5"), (2, "9007199254740992.00", "0.5"), (3, "1", "1")
    )
    new_df = make_snapshot((1, "1.00", "0.5000001"), (2, "9007199254740992.01", "0.6"))
    assert set(
        row_multiset(changed_values(old_df, new_df, "key", ["amount", "mean"], 1e-6))
    ) == {
        (2, "amount", 2.0**53, 2.0**53),
        (2, "mean", 0.5, 0.6),
        (3, "amount", 1.0, None),
        (3, "mean", 1.0, None),
    }
