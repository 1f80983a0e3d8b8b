"""Test that partitions are sized by row count, so larger inputs produce more tasks rather than larger ones."""

import pytest
from pyspark.sql.functions import input_file_name, spark_partition_id

from covermart.operators import partitions
from covermart.operators.aggregates import SUM, Measure
from covermart.operators.copies import collapse, with_copies
from covermart.operators.joins import JoinSide, sized_join, spread_join, star_join
from covermart.period import DEFAULT_PERIOD
from covermart.plans.audits import quality
from covermart.plans.contracts.reconciliation import resolve_cancellations
from covermart.plans.contracts.staging import stage_core_contracts
from covermart.plans.facts.policies import build_policy_star
from covermart.registry import QUERIES
from covermart.sources.catalog import Sources
from covermart.sources.scratch import store
from tests.support import Tables, row_multiset, physical_plan, settings

ROWS_PER_TASK = 100


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", ROWS_PER_TASK)


def get_partition_sizes(df):
    return list(row_multiset(df.select(spark_partition_id())).values())


def test_rows_per_task_is_bounded_for_any_input_size(spark):
    for num_rows in (10**3, 10**5, 10**9):
        assert (
            num_rows / partitions.num_tasks_for_rows(spark, num_rows)
            <= ROWS_PER_TASK * partitions.MAX_GROWTH_FACTOR
        )


@pytest.mark.parametrize("in_order", [False, True])
@pytest.mark.parametrize("hot", ["0", "NULL"])
def test_hot_key_is_pre_aggregated_before_shuffle(spark, hot, in_order):
    df = with_copies(spark.range(2_000).selectExpr(f"IF(id % 2 = 0, {hot}, id) AS key"))
    captured_dfs = []

    def collapse_spy(input_df):
        captured_dfs.append(input_df)
        return collapse(input_df)

    assert row_multiset(
        partitions.reduce_by(df, ["key"], collapse_spy, in_order)
    ) == row_multiset(collapse(df))
    assert max(get_partition_sizes(captured_dfs[-1])) <= ROWS_PER_TASK


def test_star_join_avoids_sort_and_bounds_partition_size(spark):
    base_df, side_df, unique_df = (
        spark.range(1_000).selectExpr("id AS key", f"id AS {name}") for name in "abc"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        joined_df = star_join(
            base_df,
            "key",
            [JoinSide(side_df), JoinSide(unique_df, "left", unique=True)],
        )
        assert row_multiset(joined_df) == {
            (key, key, key, key, 1): 1 for key in range(1_000)
        }
        assert max(get_partition_sizes(joined_df)) <= ROWS_PER_TASK
    assert "Sort" not in physical_plan(joined_df)


@pytest.mark.parametrize("hot", ["0", "NULL"])
def test_hot_key_is_aggregated_separately_and_uses_spread_join(spark, hot):
    df = spark.range(2_000).selectExpr(
        f"IF(id % 2 = 0, {hot}, id) AS key", "id % 10 AS value"
    )
    key_distribution = partitions.KeyDistribution.of(df, ["key"])

    def count_distinct_per_key(input_df):
        return input_df.distinct().groupBy("key").count()

    counts_df = key_distribution.aggregate(df, count_distinct_per_key)
    assert (
        row_multiset(counts_df) == row_multiset(count_distinct_per_key(df))
        and max(get_partition_sizes(counts_df)) <= ROWS_PER_TASK
    )
    assert sized_join(key_distribution) is spread_join


def test_resolve_cancellations_bounds_partition_size(spark):
    columns = (
        "'policy_register' AS src_name",
        "string(id % 500) AS cpz",
        "DATE'2025-04-01' AS reported",
    )
    resolved_df = resolve_cancellations(spark.range(1_000).selectExpr(*columns))
    assert (
        row_multiset(resolved_df.select("copies")) == {(2,): 500}
        and max(get_partition_sizes(resolved_df)) <= ROWS_PER_TASK
    )


def test_policy_details_are_aggregated_and_joined_in_bounded_partitions(
    spark, tmp_path
):
    tables = Tables()
    tables.product(411, 3200, 3220)
    tables.add("status_type", cont_stat_type_cd=1, cont_stat_type_ds="In force")
    for customer_id in range(200):
        policy_number = tables.policy(customer_id, 411)
        for amount in range(2 if customer_id else 150):
            tables.add("travel_detail", 2, cpz=policy_number, luggage_ins_amt=amount)
    sources = Sources.from_folder(spark, tables.write(tmp_path))
    star = build_policy_star(
        sources,
        store(stage_core_contracts(sources, DEFAULT_PERIOD), "staged"),
        DEFAULT_PERIOD,
    )
    measures = {
        Measure(SUM, "1"): "facts",
        Measure(SUM, "travel_ins_luggage_amt"): "luggage",
    }
    totals_df = star.aggregate(["cont_acct"], measures)
    assert row_multiset(totals_df.drop("cont_acct")) == {
        (2, 1): 199,
        (150, sum(range(150))): 1,
    }
    assert star.census.crowded and max(get_partition_sizes(totals_df)) <= ROWS_PER_TASK


def make_history_tables(num_customers, months):
    tables = Tables()
    for customer_id in range(num_customers):
        for month in months:
            tables.add(
                "history", 2, customerid=customer_id, month_id=month, c_claim_ins_m=1
            )
    return tables


def test_rolling_windows_bound_partition_size(spark, tmp_path):
    source_dir = make_history_tables(400, [202501, 202502]).write(tmp_path)
    rolling_df = QUERIES["history_rolling_windows"](spark, source_dir)
    assert row_multiset(rolling_df.select("month_id", "claims_q")) == {
        (202501, 1): 400,
        (202502, 2): 400,
    }
    assert max(get_partition_sizes(rolling_df)) <= ROWS_PER_TASK


def test_interval_audit_bounds_partition_size(spark, tmp_path):
    tables = Tables()
    january = {"start_dt": "2025-01-01", "end_dt": "2025-02-01"}
    for contract_id in range(300):
        tables.add(
            "contract_terms", 2 if contract_id else 200, cont_id=contract_id, **january
        )
    violations_df = QUERIES["version_interval_audit"](spark, tables.write(tmp_path))
    assert row_multiset(
        violations_df.select("versions", "overlap_days", "gap_days")
    ) == {(2, 31, 0): 299, (200, 31, 0): 1}
    assert max(get_partition_sizes(violations_df)) <= ROWS_PER_TASK


def test_load_report_bounds_distinct_rows_per_partition(spark, tmp_path, monkeypatch):
    """Cover a contract with many distinct amounts, a heavily duplicated claim, and empty tables."""
    tables, captured_dfs = Tables(), []
    for amount in range(1_000):
        tables.add("contract_value", 1 if amount else 2, cont_id=1, cont_val_am=amount)
    for source in ("contract_terms", "contract_status"):
        tables.add(source, 3, cont_id=None, start_dt=None, end_dt=None)
    tables.add("claim", 500, cpz=None, d_vzniku_pu="20250431")
    for policy_number in ("", " ", None):
        tables.add("claim", cpz=policy_number)

    def collapse_spy(input_df):
        captured_dfs.append(input_df)
        return collapse(input_df)

    monkeypatch.setattr(quality, "collapse", collapse_spy)
    report = QUERIES["source_load_report"](spark, tables.write(tmp_path)).collect()
    assert len(report) == 33 and {
        row[0]: row[1:] for row in report if row.row_count
    } == {
        "contract_value": (1_001, 1, 0, 0),
        "contract_terms": (3, 2, 3, 0),
        "contract_status": (3, 2, 3, 0),
        "claim": (503, 499, 0, 500),
    }
    for df in captured_dfs:
        distinct_rows_per_task = row_multiset(
            df.withColumn("task", spark_partition_id()).distinct().select("task")
        )
        assert max(distinct_rows_per_task.values(), default=0) <= 2 * ROWS_PER_TASK


@pytest.fixture(scope="module")
def portfolio(tmp_path_factory):
    """Write skewed source tables: one customer with 150 policies and 299 customers with one each."""
    tables = make_history_tables(300, [202503])
    tables.product(411, 3200, 3220)
    tables.add("status_type", cont_stat_type_cd=1, cont_stat_type_ds="In force")
    for customer_id in range(300):
        tables.add("customer_base", customerid=customer_id, month_id=202504)
        for _ in range(1 if customer_id else 150):
            tables.policy(customer_id, 411)
    return tables.write(tmp_path_factory.mktemp("portfolio"))


def test_customer_features_bound_partition_size_and_fully_aggregate_hot_key(
    spark, portfolio
):
    features_df = QUERIES["customer_features"](spark, portfolio)
    totals_df = features_df.select(
        "c_active_ins", "sum_payment_year_ins", "c_claim_ins_y"
    )
    assert row_multiset(totals_df) == {(1, 100, 1): 299, (150, 15_000, 1): 1}
    assert max(get_partition_sizes(features_df)) <= ROWS_PER_TASK


def test_monthly_run_bounds_rows_per_file(spark, portfolio):
    rows_per_file = row_multiset(
        QUERIES["monthly_run"](spark, portfolio).select(input_file_name())
    ).values()
    assert sum(rows_per_file) == 300 and max(rows_per_file) <= ROWS_PER_TASK


def test_history_publish_bounds_rows_per_file(spark, tmp_path):
    source_dir = make_history_tables(400, [202501, 202502]).write(tmp_path / "sources")
    target_dir = f"{tmp_path}/table"
    report_df = QUERIES["history_publish"](spark, source_dir, target_dir)
    assert dict(report_df.select("month_id", "customers").collect()) == {
        202501: 400,
        202502: 400,
    }
    assert (
        max(
            row_multiset(
                spark.read.parquet(target_dir).select(input_file_name())
            ).values()
        )
        <= ROWS_PER_TASK
    )
