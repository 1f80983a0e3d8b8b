"""Scalability tests: efficient physical plans, skew handling and no join fan-out from duplicate rows."""

import re

import pytest

from covermart.period import DEFAULT_PERIOD
from covermart.plain_sql import build_statement
from covermart.plans.contracts.holders import get_customer_holdings
from covermart.plans.contracts.staging import stage_core_contracts, stage_contracts
from covermart.plans.facts.policies import build_policy_facts
from covermart.plans.features.queries import customer_features
from covermart.plans.portfolio import timeline
from covermart.registry import QUERIES
from covermart.sources.catalog import Sources
from covermart.sources.scratch import store
from tests.support import Tables, assert_matches_sql, physical_plan, settings

FORBIDDEN_OPERATORS = re.compile(
    r"CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow|ExistingRDD"
)
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.maxMetadataStringLength": 2_000,
}
MOTOR = 411


def make_motor_lookup_tables():
    tables = Tables()
    tables.product(MOTOR, 3200, 3220)
    tables.add("status_type", cont_stat_type_cd=1, cont_stat_type_ds="In force")
    return tables


def get_query_plan(spark, folder, name):
    with settings(spark, LARGE_SCALE_CONF):
        return physical_plan(QUERIES[name](spark, folder))


@pytest.mark.parametrize(
    "name",
    [
        "customer_features",
        "reconciled_contracts",
        "claims_at_occurrence",
        "portfolio_by_month",
    ],
)
def test_plans_use_only_equi_joins_and_builtin_functions(spark, small, name):
    assert not FORBIDDEN_OPERATORS.search(get_query_plan(spark, small, name))


@pytest.mark.parametrize(
    ("name", "pushed", "unread"),
    [
        ("recent_reminders", "GreaterThanOrEqual(d_tlac_upom,20250401)", "load_dt"),
        (
            "contract_measures",
            "LessThanOrEqual(start_dt,2025-04-30)",
            "cont_gen_sign_dt",
        ),
        ("features_change", "EqualTo(month_id,202501)", "c_claim_ins_m"),
    ],
)
def test_scans_use_predicate_pushdown_and_column_pruning(
    spark, small, name, pushed, unread
):
    plan = get_query_plan(spark, small, name)
    assert pushed in plan and unread not in plan


def test_holdings_scans_use_predicate_pushdown_and_column_pruning(spark, small):
    with settings(spark, LARGE_SCALE_CONF):
        plan = physical_plan(
            get_customer_holdings(
                Sources.from_folder(spark, small), DEFAULT_PERIOD.as_of
            )
        )
    assert "EqualTo(src_name,party_contract)" in plan and "party_src_val" not in plan


def test_load_report_scans_each_table_once(spark, small):
    assert get_query_plan(spark, small, "source_load_report").count("FileScan") == 12


def test_rolling_windows_shuffle_history_once(spark, small):
    assert (
        get_query_plan(spark, small, "history_rolling_windows").count("Exchange") == 1
    )


def test_claims_at_occurrence_scans_claims_once(spark, small, monkeypatch):
    plans = []

    def record_plan_and_store(df, label):
        plans.append(physical_plan(df))
        return store(df, label)

    monkeypatch.setattr(timeline, "store", record_plan_and_store)
    plans.append(get_query_plan(spark, small, "claims_at_occurrence"))
    assert "".join(plans).count("/claim.parquet") == 1


def test_duplicate_source_rows_collapse_to_one_weighted_row_per_contract(
    spark, tmp_path
):
    tables = make_motor_lookup_tables()
    copy_counts = (2, 60, 200, 3_000)
    for n in copy_counts:
        tables.policy(n, MOTOR, times=n)
    staged_df = stage_core_contracts(
        Sources.from_folder(spark, tables.write(tmp_path)), DEFAULT_PERIOD
    )
    assert sorted(staged_df.select("customerid", "copies").collect()) == [
        (n, n**4) for n in copy_counts
    ]


@pytest.fixture(scope="module")
def explosive(tmp_path_factory):
    """Write two policies that naive joins would fan out to 3,000^7 and 2,000^3 rows."""
    tables = make_motor_lookup_tables()
    for customer_id in (1, 2):
        tables.add("customer_base", customerid=customer_id, month_id=202504)
    duplicated_policy = tables.policy(1, MOTOR, times=3_000)
    for feed in ("motor_cancellation", "pending_cancellation", "policy_register"):
        tables.add(feed, 3_000, cpz=duplicated_policy, dat_storna="20250420")
    skewed_policy = tables.policy(2, MOTOR)
    for amount in range(1, 2_001):
        tables.add(
            "claim",
            cpz=skewed_policy,
            d_vzniku_pu="20250405",
            d_revidacie="20250410",
            plnenie=amount,
        )
        tables.add(
            "reminder", cpz=skewed_policy, d_tlac_upom="20250405", dlzne_poistne=amount
        )
        tables.add("travel_detail", cpz=skewed_policy, luggage_ins_amt=amount)
    return tables.write(tmp_path_factory.mktemp("explosive"))


def test_features_are_exact_when_fanout_is_too_large_to_materialize(spark, explosive):
    duplicated, skewed = sorted(customer_features(spark, explosive).collect())
    assert (
        duplicated.c_active_ins,
        duplicated.sum_payment_year_ins,
        duplicated.recency_canceled_ins,
    ) == (1, 100, 10)
    assert (skewed.c_active_ins, skewed.c_total_ins) == (2_000**3, 1)
    assert (
        skewed.sum_payout_ins_m == skewed.sum_owed_ins_m == sum(range(2_001)) * 2_000**2
    )


def test_staged_rows_are_counted_without_materialization(spark, explosive):
    counts = [
        row.staged_rows
        for row in QUERIES["staging_drop_reasons"](spark, explosive).collect()
    ]
    assert sorted(counts) == [1, 3_000**4]


def test_staging_salts_join_when_holder_has_many_customers(spark, tmp_path):
    tables = make_motor_lookup_tables()
    tables.policy(1, MOTOR)
    tables.policy(2, MOTOR)
    holding = next(
        row
        for row in tables.rows["party_version"]
        if row["src_name"] == "party_contract"
    )
    holder_id = holding["party_id"]
    for customer_id in range(10_000, 25_000):
        tables.add(
            "party_relation",
            party_id=customer_id,
            child_party_id=holder_id,
            party_rltd_rsn_cd=4,
        )
    folder = tables.write(tmp_path)
    staged_df = QUERIES["staged_contracts"](spark, folder)
    assert "_salt" in physical_plan(staged_df)
    assert (
        assert_matches_sql(staged_df, build_statement("staged_contracts"), folder)
        == 15_002
    )


def test_policy_facts_with_skewed_claims_are_salted_and_match_sql(spark, tmp_path):
    tables = make_motor_lookup_tables()
    skewed_policy = tables.policy(1, MOTOR)
    _ = tables.policy(2, MOTOR)
    for amount in range(6_000):
        tables.add(
            "claim",
            cpz=skewed_policy,
            d_vzniku_pu="20250405",
            d_revidacie="20250410",
            plnenie=amount,
        )
    for amount in range(2):
        tables.add(
            "reminder", cpz=skewed_policy, d_tlac_upom="20250405", dlzne_poistne=amount
        )
    folder = tables.write(tmp_path)
    sources = Sources.from_folder(spark, folder)
    facts_df = build_policy_facts(
        sources, stage_contracts(sources, DEFAULT_PERIOD), DEFAULT_PERIOD
    )
    assert "_salt" in physical_plan(facts_df)
    assert (
        assert_matches_sql(facts_df, build_statement("policy_facts"), folder) == 12_001
    )


def test_cancellations_are_exploded_by_month_after_holder_join(spark, tmp_path):
    tables = make_motor_lookup_tables()
    matched_policy = tables.policy(1, MOTOR, times=2)
    for number in (matched_policy, "unknown"):
        for load_date in ("2025-02-28", "2025-03-01", "2025-03-31", "2025-04-01"):
            tables.add("policy_register", cpz=number, load_dt=load_date)
    stale_df = QUERIES["stale_customer_months"](spark, tables.write(tmp_path), 202501)
    plan = physical_plan(stale_df)
    assert plan.rindex("Generate explode") < plan.index("Join [cpz")
    assert dict(stale_df.select("month_id", "late_cancellations").collect()) == {
        202501: 4,
        202502: 3,
        202503: 1,
    }
