"""Validate samples and sketch-based estimates against exact counts."""

from collections import Counter

import pytest

from covermart.plain_sql import build_statement
from covermart.plans.audits import queries
from covermart.plans.audits.quality import JOIN_KEYS, find_skewed_keys
from tests.support import Tables, row_multiset, connect_duckdb, settings


@pytest.fixture(params=["medium", "tangled"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_key_sample_returns_up_to_twenty_existing_keys_per_source(spark, folder):
    keys_sql = f"SELECT * FROM ({build_statement('feed_numbers')}) UNION SELECT 'contract', cont_acct FROM contract"
    existing_keys = {
        row
        for row in connect_duckdb(folder).sql(keys_sql).fetchall()
        if row[1] is not None
    }
    sample = row_multiset(queries.key_sample(spark, folder))
    assert sample.keys() <= existing_keys and set(sample.values()) == {1}
    key_counts = Counter(source for source, _ in existing_keys)
    assert Counter(source for source, _ in sample) == {
        source: min(n, 20) for source, n in key_counts.items()
    }


def test_approx_distinct_counts_are_within_five_percent(spark, folder):
    exact_counts = connect_duckdb(folder).sql("""
        WITH events AS (
            SELECT src_name, strftime(load_dt, '%Y%m')::INT AS month_id, cpz
            FROM (SELECT src_name, cpz, load_dt FROM cancellation WHERE src_name <> 'retired_source'
                  UNION ALL SELECT 'claim', cpz, load_dt FROM claim
                  UNION ALL SELECT 'reminder', cpz, load_dt FROM reminder)
            WHERE cpz IS NOT NULL)
        SELECT src_name, month_id, count(*), count(DISTINCT cpz),
               (SELECT count(DISTINCT cpz) FROM events past
                WHERE past.src_name = now.src_name AND past.month_id <= now.month_id)
        FROM events now GROUP BY src_name, month_id ORDER BY ALL
        """)
    estimates = sorted(queries.approx_distinct_numbers(spark, folder).collect())
    for estimate, expected in zip(estimates, exact_counts.fetchall(), strict=True):
        assert estimate[:3] == expected[:3]
        assert estimate[3:] == pytest.approx(expected[3:], rel=0.05)


def test_premium_quantiles_are_observed_values_within_rank_tolerance(spark, folder):
    premiums_sql = f"SELECT month_id, list(sum_payment_year_ins) FROM ({build_statement('stored_months')})"
    premiums = dict(
        connect_duckdb(folder)
        .sql(f"{premiums_sql} WHERE sum_payment_year_ins > 0 GROUP BY ALL")
        .fetchall()
    )
    rows = queries.approx_premium_quantiles(spark, folder).collect()
    assert {row.month_id: row.customers for row in rows} == {
        month: len(v) for month, v in premiums.items()
    }
    for month, customer_count, *quantiles in rows:
        for probability, value in zip((0.1, 0.5, 0.9, 0.99), quantiles, strict=True):
            assert value in premiums[month]
            assert (
                sum(premium < value for premium in premiums[month]) / customer_count
                <= probability + 0.005
            )
            assert (
                sum(premium <= value for premium in premiums[month]) / customer_count
                >= probability - 0.005
            )


def test_skewed_keys_include_all_above_one_percent_and_none_below_half_percent(
    spark, folder
):
    rows = queries.heavy_join_keys(spark, folder).collect()
    for table, key in JOIN_KEYS.items():
        counts_sql = f"SELECT {key}::TEXT, count(*) FROM {table} GROUP BY ALL"
        counts = dict(connect_duckdb(folder).sql(counts_sql).fetchall())
        total_rows = sum(counts.values())
        reported = {row.key_value: row for row in rows if row.table_name == table}
        assert {value for value, n in counts.items() if n >= total_rows / 100} - {
            None
        } <= reported.keys()
        for value, row in reported.items():
            assert (
                value is not None
                and row.table_rows == total_rows
                and counts[value] >= total_rows / 200
            )
            assert abs(row.key_rows - counts[value]) <= total_rows / 200


@pytest.mark.parametrize("adaptive", [True, False])
def test_finds_skewed_key_when_cardinality_exceeds_sketch_capacity(spark, adaptive):
    key_expr = """CASE WHEN id % 100 = 0 THEN -1 WHEN id % 250 = 1 THEN -2 WHEN id % 10 = 2 THEN NULL
                   ELSE id END AS key"""
    with settings(
        spark,
        {"spark.sql.adaptive.enabled": adaptive, "spark.sql.shuffle.partitions": 40},
    ):
        (skewed_key,) = find_skewed_keys(
            spark.range(1_000_000, numPartitions=16).selectExpr(key_expr), "key"
        ).collect()
    assert skewed_key.key_value == "-1" and skewed_key.key_rows == pytest.approx(
        10_000, abs=1_000
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.key_sample,
        queries.heavy_join_keys,
        queries.approx_distinct_numbers,
        queries.approx_premium_quantiles,
    ],
)
def test_empty_sources_return_no_rows(spark, tmp_path, query):
    assert query(spark, Tables().write(tmp_path)).collect() == []
