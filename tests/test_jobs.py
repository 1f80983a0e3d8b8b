"""Test the state of published tables after reruns, failures, restarts and restatements."""

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException

from covermart import rules
from covermart.jobs import monthly, queries
from covermart.operators.copies import collapse
from covermart.operators.partitions import KeyDistribution
from covermart.period import DEFAULT_PERIOD
from covermart.plain_sql import build_statement
from covermart.plans.audits.queries import join_key_investigation, stale_customer_months
from covermart.plans.contracts import reconciliation, staging
from covermart.plans.facts.layout import FACT_COLUMNS
from covermart.plans.facts.queries import contract_facts
from covermart.plans.features import assembly, layout
from covermart.plans.identity.queries import assured_links_direct
from covermart.sources.catalog import Sources
from covermart.sources.feature_table import FeatureTable
from covermart.sources.schemas import STORED_FEATURES
from covermart.sources.scratch import ScratchSpace
from tests.support import (
    Tables,
    assert_matches_sql,
    row_multiset,
    connect_duckdb,
    make_df,
)


@pytest.fixture
def table(spark, tmp_path):
    return FeatureTable(spark, f"{tmp_path}/features")


def months(spark, *rows):
    return make_df(spark, rows, month_id="int", customerid="bigint")


def list_partition_files(table, month):
    return sorted(Path(table.path).glob(f"month_id={month}/*.parquet"))


def test_publish_overwrites_only_specified_partitions(spark, table):
    table.publish(
        months(spark, (202503, 1), (202504, 1), (202504, 2)), [202503, 202504]
    )
    table.publish(months(spark, (202503, 9), (202504, 3)), [202504])
    assert set(row_multiset(table.read(table.months()))) == {(202503, 1), (202504, 3)}
    assert spark.read.parquet(table.path).count() == 2


def test_publishing_empty_month_clears_existing_rows(spark, table):
    table.publish(months(spark, (202504, 1)), [202504])
    table.publish(months(spark), [202504, 202505])
    assert table.months() == [202504, 202505]
    assert table.read([202504, 202505]).isEmpty()


def test_failed_write_preserves_existing_partition(spark, table):
    table.publish(months(spark, (202504, 1)), [202504])
    customer_expr = "IF(id = 8, raise_error('lost'), id) AS customerid"
    failing_df = spark.range(9).selectExpr("202504 AS month_id", customer_expr)
    with pytest.raises(PySparkException, match="lost"):
        table.publish(failing_df, [202504])
    assert list(row_multiset(table.read([202504]))) == [(202504, 1)]


def test_read_prunes_partitions_and_rejects_incomplete_months(spark, table):
    table.publish(months(spark, (202503, 1), (202504, 1)), [202503, 202504])
    spark.range(1).toDF("customerid").write.parquet(f"{table.path}/month_id=202505")
    assert all("month_id=202504" in path for path in table.read([202504]).inputFiles())
    assert table.unfinished_months() == [202505]
    with pytest.raises(LookupError, match="202505"):
        table.read([202504, 202505])


def test_new_feature_column_is_null_in_earlier_months(spark, table):
    table.publish(months(spark, (202503, 1)), [202503])
    table.publish(months(spark, (202504, 1)).selectExpr("*", "7 AS added"), [202504])
    assert set(row_multiset(table.read(table.months()))) == {
        (202503, 1, None),
        (202504, 1, 7),
    }


def test_backfill_joins_holders_and_reconciles_feeds_once(
    spark, table, tmp_path, monkeypatch
):
    join_spy = Mock(wraps=staging.join_holders)
    verdicts_spy = Mock(wraps=reconciliation._verdicts)
    monkeypatch.setattr(staging, "join_holders", join_spy)
    monkeypatch.setattr(reconciliation, "_verdicts", verdicts_spy)
    monthly.backfill(
        Sources.from_folder(spark, Tables().write(tmp_path / "sources")),
        202504,
        202505,
        table,
    )
    assert (
        table.months() == [202504, 202505]
        and join_spy.call_count == verdicts_spy.call_count == 1
    )


def test_multi_month_staging_matches_single_month_staging(spark, tangled):
    sources = Sources.from_folder(spark, tangled)
    periods = [DEFAULT_PERIOD.shifted(offset) for offset in (0, -3, 1)]
    for period, staged_df in zip(
        periods,
        staging.materialize_core_contracts(sources, periods, ScratchSpace(spark)),
    ):
        assert (
            row_multiset(collapse(staged_df))
            == row_multiset(collapse(staging.stage_core_contracts(sources, period)))
            != {}
        )


def test_run_fails_on_incomplete_month_missing_from_source_history(
    spark, tangled, table
):
    sources = Sources.from_folder(spark, tangled)
    sources = sources.replace(history=sources["history"].filter("month_id < 202504"))
    for month in (202503, 202504):
        spark.range(1).toDF("customerid").write.parquet(
            f"{table.path}/month_id={month}"
        )
    assert (
        not monthly.earlier_months(sources, table, DEFAULT_PERIOD)
        .filter("month_id = 202503")
        .isEmpty()
    )
    with pytest.raises(ValueError, match="month 202504 .* is unfinished"):
        monthly.run_month(sources, DEFAULT_PERIOD.shifted(1), table)
    assert table.months() == [] and table.unfinished_months() == [202503, 202504]


def test_restatement_recomputes_only_customers_with_late_arriving_rows(
    spark, table, tmp_path, monkeypatch
):
    tables = Tables()
    tables.product(411, 3200, 3220)
    tables.add("product", prod_id=7, prod_src_val=rules.CARD_PRODUCT, src_syst_cd=790)
    tables.add("status_type", cont_stat_type_cd=1, cont_stat_type_ds="In force")
    for customer_id in (1, 2):
        tables.add("customer_base", customerid=customer_id, month_id=202504)
    late_arrival_dates = {"d_tlac_upom": "20250405", "load_dt": "2025-05-02"}
    tables.add(
        "reminder", cpz=tables.policy(1, 411), dlzne_poistne=9, **late_arrival_dates
    )
    # Customer 1's card insurance is priced from customer 2's policy.
    tables.policy(2, 7, start="2025-04-10", instalment=5)
    tables.add("product", prod_id=31, prod_type_cd=16)
    tables.add("product_name", prod_id=31, prod_nm_cz="Standard")
    tables.add("product_hierarchy", prod_id=31, child_prod_id=31)
    tables.add("card", card_id=1, month_id=202504, account_owner=1)
    tables.add("card_service", card_id=1, prod_id=31)
    customers_per_call = []
    original_compute = assembly.compute_current

    def compute_spy(sources, staged, *args, **kwargs):
        customers_per_call.append({row.customerid for row in staged.collect()})
        return original_compute(sources, staged, *args, **kwargs)

    monkeypatch.setattr(assembly, "compute_current", compute_spy)
    sources = Sources.from_folder(spark, tables.write(tmp_path / "sources"))
    assert (1, "sum_owed_ins_m", 0, 9) in row_multiset(
        monthly.restate_month(sources, DEFAULT_PERIOD, table)
    )
    published_df = table.read([202504])
    assert customers_per_call == [{1, 2}, {1}] and published_df.columns == [
        *layout.KEY_COLUMNS,
        *layout.FEATURES,
    ]
    amounts_df = published_df.select(
        "customerid", "sum_payment_year_ins", "sum_owed_ins_m"
    )
    assert row_multiset(amounts_df) == {(1, 105, 9): 1, (2, 100, 0): 1}


def test_interrupted_restatement_of_loaded_month_can_be_retried(
    spark, table, tmp_path, monkeypatch
):
    tables = Tables()
    tables.add("customer_base", customerid=1, month_id=202503)
    stored_features = dict.fromkeys(STORED_FEATURES, 0) | {"c_active_ins": 2}
    tables.add("history", customerid=1, month_id=202503, **stored_features)
    sources = Sources.from_folder(spark, tables.write(tmp_path / "sources"))
    monthly.load_history(sources, table)

    def restate():
        return monthly.restate_month(
            sources, DEFAULT_PERIOD.shifted(-1), table, f"{tmp_path}/report"
        )

    def fail_publish(*_):
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(table, "publish", fail_publish)
        restate()
    assert restate().collect() == [(1, "c_active_ins", 2, 0)]
    assert sorted(
        row_multiset(spark.read.parquet(f"{tmp_path}/report").select("run"))
    ) == [(1,), (2,)]
    assert len(table.read([202503]).columns) == 141


def test_empty_sources_publish_empty_month(spark, tmp_path):
    source_dir = Tables().write(tmp_path)
    assert queries.monthly_run(spark, source_dir).collect() == []
    assert queries.history_publish(spark, source_dir).collect() == []


def test_fact_table_is_written_with_full_schema(spark, tangled, tmp_path):
    contract_facts(spark, tangled, target=f"{tmp_path}/facts")
    facts_df = spark.read.parquet(f"{tmp_path}/facts")
    assert facts_df.dtypes == list(FACT_COLUMNS.items()) and len(facts_df.columns) == 79
    assert_matches_sql(facts_df, build_statement("contract_facts"), tangled)


def test_links_are_appended_to_existing_table(spark, small, tmp_path):
    first_run = row_multiset(assured_links_direct(spark, small, f"{tmp_path}/links"))
    assert (
        row_multiset(assured_links_direct(spark, small, f"{tmp_path}/links"))
        == first_run + first_run
    )


def test_join_key_investigation_writes_sample_keys_per_source(spark, medium, tmp_path):
    join_key_investigation(spark, medium, target=f"{tmp_path}/samples")
    samples_df = spark.read.parquet(f"{tmp_path}/samples/run=1")
    staged_keys_sql = f"SELECT 'staged_contracts', cont_acct FROM ({build_statement('staged_contracts')})"
    source_keys = (
        connect_duckdb(medium)
        .sql(f"{staged_keys_sql} UNION SELECT src_name, cpz FROM cancellation")
        .fetchall()
    )
    assert len(row_multiset(samples_df)) == 80 and row_multiset(
        samples_df
    ).keys() <= set(source_keys)
    assert set(row_multiset(samples_df.select("src_name")).values()) == {20}
