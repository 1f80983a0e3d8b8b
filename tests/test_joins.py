"""Test that skew-resistant joins match plain joins and split hot keys across partitions."""

import random

import pytest
from pyspark.sql.functions import count_distinct, spark_partition_id

from covermart.operators.copies import (
    collapse,
    explode_copies,
    join_counted,
    number_copies,
)
from covermart.operators.joins import JoinSide, spread_join, star_join
from tests.support import row_multiset, make_df, physical_plan, settings

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": -1}
FIXED_PARTITIONS = NO_BROADCAST | {"spark.sql.adaptive.enabled": False}
AGGRESSIVE_SKEW_JOIN_CONF = NO_BROADCAST | {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.shuffle.partitions": 32,
}


def make_random_join_input(spark, rng, value_column, num_rows):
    keys = [0, 0, 0, 1, 2, 3, 4, 5, None]
    values = [*range(6), None]
    rows = [(rng.choice(keys), rng.choice(values)) for _ in range(num_rows)]
    return make_df(spark, rows, key="bigint", **{value_column: "int"})


def get_largest_partition_fraction(df):
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def make_skewed_df(spark, num_rows=60_000):
    ids_df = spark.range(num_rows, numPartitions=8)
    return ids_df.selectExpr("IF(id % 2 = 0, 0, id) AS key", "xxhash64(id) AS value")


def test_collapse_and_explode_copies_round_trip(spark):
    df = make_random_join_input(spark, random.Random(1), "value", 200)
    assert collapse(df).count() == df.distinct().count()
    assert row_multiset(
        explode_copies(collapse(collapse(df)), least_chunk=3)
    ) == row_multiset(df)


def test_number_copies_is_sequential_across_chunks(spark):
    df = make_df(spark, [(7, 10), (None, 1)], value="int", copies="bigint")
    expected = [(None, 0), *((7, index) for index in range(10))]
    assert row_multiset(number_copies(df, "copy", least_chunk=3)) == dict.fromkeys(
        expected, 1
    )


def test_explode_copies_distributes_single_row_across_partitions(spark):
    single_row_df = make_df(spark, [(7, 100_000)], value="int", copies="bigint")
    with settings(spark, FIXED_PARTITIONS):
        assert get_largest_partition_fraction(explode_copies(single_row_df)) < 0.25


def test_explode_copies_distributes_uncollapsed_duplicates_across_partitions(spark):
    duplicates_df = spark.range(400_000, numPartitions=8).selectExpr(
        "id DIV 1000000 AS value", "1L AS copies"
    )
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k"}):
        assert get_largest_partition_fraction(explode_copies(duplicates_df)) < 0.25
    assert physical_plan(explode_copies(duplicates_df)).count("Exchange") == 1


@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_counted_multiplies_duplicate_counts(spark, how):
    rng = random.Random(2)
    left_df = make_random_join_input(spark, rng, "a", 60)
    right_df = make_random_join_input(spark, rng, "b", 12)
    joined_df = join_counted(
        collapse(left_df), collapse(right_df), "key", how, spread_join
    )
    assert row_multiset(explode_copies(joined_df)) == row_multiset(
        left_df.join(right_df, "key", how)
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_spread_join_matches_plain_join(spark, how):
    rng = random.Random(3)
    left_df = make_random_join_input(spark, rng, "a", 40)
    right_df = make_random_join_input(spark, rng, "b", 6)
    assert row_multiset(spread_join(left_df, right_df, "key", how)) == row_multiset(
        left_df.join(right_df, "key", how)
    )


def test_spread_join_to_aggregate_triggers_aqe_skew_split_unlike_plain_join(spark):
    with settings(spark, AGGRESSIVE_SKEW_JOIN_CONF):
        df = make_skewed_df(spark)
        counts_df = df.groupBy("key").count()
        plain_df = df.join(counts_df, "key")
        spread_df = spread_join(df, counts_df, "key")
        assert row_multiset(plain_df) == row_multiset(spread_df)
    assert "skew=true" not in physical_plan(plain_df)
    assert "skew=true" in physical_plan(spread_df)


@pytest.mark.parametrize("rows_per_salt", [2, 50, 10**9])
@pytest.mark.parametrize(
    "sizes", [(40, 6, 6, 3), (6, 40, 6, 3), (6, 6, 40, 3), (9, 0, 40, 40)]
)
def test_star_join_matches_chained_joins_regardless_of_salting(
    spark, sizes, rows_per_salt
):
    rng = random.Random(sum(sizes))
    base_df, required_df, *optional_dfs = (
        make_random_join_input(spark, rng, name, size)
        for name, size in zip("abcd", sizes)
    )
    sides = [JoinSide(required_df)] if sizes[1] else []
    sides += [JoinSide(df, "left") for df in optional_dfs]
    sides.append(
        JoinSide(spark.range(3).selectExpr("id AS key", "id AS e"), "left", unique=True)
    )
    expected_df = base_df
    for side in sides:
        expected_df = expected_df.join(side.rows, "key", side.how)
    assert row_multiset(
        explode_copies(star_join(base_df, "key", sides, rows_per_salt=rows_per_salt))
    ) == row_multiset(expected_df)


def test_star_join_salts_distinct_inputs(spark):
    rng = random.Random(6)
    base_df = make_random_join_input(spark, rng, "a", 12).distinct()
    side_df = make_random_join_input(spark, rng, "b", 40).distinct()
    joined_df = star_join(
        base_df,
        "key",
        [JoinSide(side_df, "left")],
        distinct_inputs=True,
        rows_per_salt=1,
    )
    assert row_multiset(explode_copies(joined_df)) == row_multiset(
        base_df.join(side_df, "key", "left")
    )


def test_star_join_splits_hot_key_on_right_side_of_left_join(spark):
    base_df = spark.range(60_000).toDF("key")
    side_df = make_skewed_df(spark)
    with settings(spark, FIXED_PARTITIONS):
        assert (
            get_largest_partition_fraction(base_df.join(side_df, "key", "left")) > 0.4
        )
        assert (
            get_largest_partition_fraction(
                star_join(
                    base_df, "key", [JoinSide(side_df, "left")], rows_per_salt=500
                )
            )
            < 0.2
        )


def test_star_join_splits_high_fanout_key_with_small_inputs(spark):
    base_df, *side_dfs = (
        spark.range(36).selectExpr("7 AS key", f"id AS {name}") for name in "abcd"
    )
    joined_df = star_join(base_df, "key", list(map(JoinSide, side_dfs)))
    assert joined_df.distinct().count() == joined_df.count() == 36**4
    assert get_largest_partition_fraction(joined_df) < 0.25


def test_star_join_splits_any_number_of_hot_keys(spark):
    base_df, side_df = (
        spark.range(24_000).selectExpr("id % 1200 AS key", f"id AS {name}")
        for name in "ab"
    )
    joined_df = star_join(
        base_df, "key", [JoinSide(side_df)], rows_per_salt=25
    ).withColumn("task", spark_partition_id())
    tasks_per_key_df = joined_df.groupBy("key").agg(
        count_distinct("task").alias("tasks")
    )
    assert tasks_per_key_df.filter("tasks > 1").count() == 1_200


def test_star_join_distributes_null_keys_across_partitions(spark):
    base_df = spark.range(60_000).selectExpr("IF(id % 2 = 0, NULL, id) AS key", "id")
    sides = [JoinSide(make_skewed_df(spark, 100), "left")]
    with settings(spark, FIXED_PARTITIONS):
        assert (
            get_largest_partition_fraction(
                star_join(base_df, "key", sides, rows_per_salt=500)
            )
            < 0.2
        )
