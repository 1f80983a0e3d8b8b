"""Check report, audit and streaming queries against hand-computed results on small synthetic datasets.

The as-of date is 2025-04-30, the reporting month is the 30 days after 2025-03-31, and the lookback
cutoff is 2020-04-30. Each case adds its input rows and returns the expected result. Within a case,
policies are assigned the IDs 1000, 1002, 1004, ...
"""

from __future__ import annotations

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from covermart.registry import QUERIES
from covermart.rules import CANCELLED_STATUS, DENIED_OUTCOME
from covermart.sources.schemas import FEEDS, SCHEMAS
from tests.support import Tables

MOTOR, HOME = 411, 511
OPEN, CANCELLED = 1, 2
CASES = {}


def case(build):
    """Register a test case builder. Its function name must match the query under test."""
    CASES[build.__name__] = build
    return build


def add_claim(tables, number, occurred, payout=None, reviewed=None, **kwargs):
    tables.add(
        "claim",
        cpz=number,
        d_vzniku_pu=occurred,
        d_revidacie=reviewed,
        plnenie=payout,
        **kwargs,
    )


def add_person(tables, customer_id, national_id, system=790):
    party_id = tables.party(customer_id, system)
    tables.add(
        "person",
        party_id=party_id,
        party_indiv_rc=national_id,
        party_indiv_close_dt="2999-12-31",
    )
    return party_id


def make_january_date_range(start_day, end_day):
    return {"start_dt": date(2025, 1, start_day), "end_dt": date(2025, 1, end_day)}


def with_zero_rows(rows, names):
    return rows + [
        (name, 0, 0, 0, 0) for name in names if name not in {row[0] for row in rows}
    ]


@case
def key_format_profile(tables):
    for contract_id, number in enumerate(["123-456", "789", None]):
        tables.add("contract", cont_id=contract_id, cont_acct=number)
    for number in ("1-2", "1-2", ""):
        tables.add("claim", cpz=number)
    return with_zero_rows([("contract", 3, 2, 1, 1), ("claim", 3, 3, 2, 1)], FEEDS)


@case
def fill_rate_report(tables):
    tables.policy(1, MOTOR, canceled="2025-04-29")
    tables.policy(1, MOTOR, canceled="2025-04-30")
    tables.add(
        "motor_cancellation", 2, cpz=tables.policy(1, MOTOR), dat_storna="20250101"
    )
    tables.add("policy_register", cpz=tables.policy(1, MOTOR), dat_storna="20250231")
    tables.policy(1, HOME)
    return [("411", 4, 1, 5, 3, 2, 1), ("511", 1, 0, 1, 0, 0, 0)]


@case
def normalization_impact(tables):
    for contract_id, number in enumerate(["123-456", "123456789-01"]):
        tables.add("contract", cont_id=contract_id, cont_acct=number)
    for number in ("123456", "123-456", "123456789-77", "12-3456", None):
        tables.add("claim", cpz=number)
    return with_zero_rows([("claim", 4, 1, 3, 2)], FEEDS)


@case
def join_key_investigation(tables):
    tables.policy(1, MOTOR, number="111111111", canceled="2025-01-01")
    for number in ("222222222", "333333333", "44-4"):
        tables.policy(1, MOTOR, number=number)
    tables.add("motor_cancellation", cpz="222222222", dat_storna="20250101")
    tables.add("pending_cancellation", cpz="333333333-01", dat_storna="20250101")
    for number in ("222222222", "222222222", None):
        tables.add("policy_register", cpz=number)
    key_format_counts = (4, 1, 1, 0, 1, 1, 2, 0)
    staged = (1, 3)
    reconciled = (3, 2, 2)
    normalized = (4, 1, 1)
    return [(*key_format_counts, *staged, *reconciled, *normalized)]


@case
def newly_cancelled_contracts(tables):
    for customer_id in (1, 2, 3, 4):
        warehouse_cancel_date = "2025-01-01" if customer_id == 4 else None
        tables.policy(
            customer_id,
            MOTOR,
            number=f"{customer_id}" * 9,
            canceled=warehouse_cancel_date,
        )
    cancellations = {
        "111111111-01": "20250430",
        "222-222222": "20250331",
        "444444444-01": "20250401",
    }
    for number, cancel_date in (
        cancellations | {"333333333-01": "20250401", "333333333": "20250402"}
    ).items():
        tables.add("motor_cancellation", cpz=number, dat_storna=cancel_date)
    return [
        (1, 1000, "111111111", "2025-04-30", 1),
        (2, 1002, "222222222", "2025-03-31", 0),
    ]


@case
def cancellation_conflicts(tables):
    for cancel_date in ("20250110", "20250120", "no date"):
        tables.add("pending_cancellation", cpz="a", dat_storna=cancel_date)
    tables.add("motor_cancellation", cpz="a")
    tables.add("policy_register", cpz="a", dat_storna="20250101")
    for feed in ("motor_cancellation", "policy_register"):
        tables.add(feed, cpz="agreed", dat_storna="20250101")
    return [("a", 2, 3, "2025-01-01", "2025-01-20", "pending_cancellation", 2)]


@case
def orphan_feed_numbers(tables):
    tables.add("contract", cont_id=1, cont_acct="123-456")
    for number in ("123456", "123-456", "123-456", None):
        tables.add("reminder", cpz=number)
    return [("reminder", "123-456", 2)]


@case
def number_collisions(tables):
    for contract_id, number in enumerate(
        ["777", "777", "123-456", "123456", "123456", None]
    ):
        tables.add("contract", cont_id=contract_id, cont_acct=number)
    return [("123456", 2, 3, 2)]


@case
def source_load_report(tables):
    add_claim(tables, "a", "20250431", times=3)
    add_claim(tables, "a", None)
    tables.add("contract_terms", cont_id=1, start_dt="2025-01-01", end_dt="2025-01-01")
    tables.add("contract_terms", cont_id=1, end_dt=None)
    tables.add("contract_date_current", 2, cont_id=1)
    rows = [
        ("claim", 4, 2, 0, 3),
        ("contract_terms", 2, 0, 2, 0),
        ("contract_date_current", 2, 1, 0, 0),
    ]
    lookup_rows = [
        (name, 2, 0, 0, 0) for name in ("product", "product_category", "status_type")
    ]
    return with_zero_rows(rows + lookup_rows, SCHEMAS)


@case
def unmatched_labels(tables):
    for label in ("Stret so zverou", "Stret so zverou ", "Stret so zverou ", None):
        tables.add("claim", typ_pu_popis=label)
    tables.add("travel_detail", risk_type="turisticke", variant="Exclusive")
    return [("typ_pu_popis", "Stret so zverou ", 2), ("variant", "Exclusive", 1)]


@case
def version_interval_audit(tables):
    for contract_id, start, end in [
        (1, 1, 10),
        (1, 8, 15),
        (1, 20, 25),
        (2, 1, 10),
        (2, 10, 20),
        (2, 25, 22),
    ]:
        tables.add(
            "contract_terms", cont_id=contract_id, **make_january_date_range(start, end)
        )
    return [("contract_terms", 1, None, 3, 2, 5)]


@case
def card_cover_periods(tables):
    for start, end in [(1, 10), (10, 15), (16, 20)]:
        tables.add(
            "card_service", card_id=1, prod_id=31, **make_january_date_range(start, end)
        )
    return [
        (1, 31, "2025-01-01", "2025-01-15", 2, None),
        (1, 31, "2025-01-16", "2025-01-20", 1, 1),
    ]


@case
def uncounted_claims(tables):
    add_claim(tables, "a", "20250401", 1, "20250430", load_dt="2025-04-30")
    add_claim(tables, "a", "20250401", 2, "20250430", load_dt="2025-05-01")
    add_claim(tables, "a", "20250430", 4, "20250501")
    add_claim(tables, "a", "20250430")
    add_claim(tables, "a", "unknown", 8)
    payouts_by_outcome = {
        "counted": 1,
        "arrived_late": 2,
        "other_month": 4,
        "unreviewed": 0,
    }
    return [
        (202504, outcome, 1, payouts) for outcome, payouts in payouts_by_outcome.items()
    ]


@case
def staging_drop_reasons(tables):
    tables.policy(1, MOTOR, times=2)
    tables.policy(1, product=999)
    tables.policy(1, MOTOR, status_since="2025-05-01")
    tables.policy(1, MOTOR, status=CANCELLED, status_since="2020-04-29")
    tables.policy(1, MOTOR, status=CANCELLED, status_since="2020-04-30")
    tables.add("contract", cont_id=1, src_syst_cd=790, cont_type_cd=3)
    dropped = [
        (1, "no_holder", 0),
        (1002, "no_product", 0),
        (1004, "no_status", 0),
        (1006, "too_old", 0),
    ]
    return [(1000, "staged", 16), (1008, "staged", 1), *dropped]


@case
def fact_fanout_audit(tables):
    tables.policy(1, MOTOR, number="a")
    add_claim(tables, tables.policy(1, MOTOR), "20250405", 1, "20250410", times=2)
    for amount in (1, 2):
        add_claim(tables, "a", "20250405", amount, "20250410")
    for amount in (1, 2, 3):
        tables.add("reminder", cpz="a", d_tlac_upom="20250405", dlzne_poistne=amount)
    return [(1, "a", 6, 6, 600, 100, 500)]


@case
def stale_customer_months(tables):
    tables.policy(1, MOTOR, number="a")
    co_holder_id = tables.party(2)
    tables.add(
        "party_contract",
        cont_id=1000,
        party_id=co_holder_id,
        party_role_cd=168,
        start_dt="2025-03-01",
    )
    tables.add("policy_register", cpz="a", load_dt="2025-03-31")
    add_claim(tables, "a", "20250405", 1, "20250410", load_dt="2025-05-01")
    add_claim(tables, "a", "20250305", 1, "20250410", load_dt="2025-05-02")
    tables.add("reminder", cpz="a", d_tlac_upom="20250430", load_dt="2025-04-30")
    for month in (202301, 202404, 202404, 202413, None, 202502, 202503, 202505):
        tables.add("history", customerid=1, month_id=month)
    former_holder = dict(
        cont_id=1000, party_id=tables.party(3), party_role_cd=168, end_dt="2024-04-30"
    )
    for start in ("2022-01-01", "2023-01-31"):
        tables.add("party_contract", start_dt=start, **former_holder)
    add_claim(tables, "a", "20230105", 1, "20230110", load_dt="2023-02-01")
    for print_date in ("20240430", "20240531", "20250531"):
        tables.add("reminder", cpz="a", d_tlac_upom=print_date, load_dt="2025-06-01")
    earlier_rows = [
        (customer_id, 202301, 1, 0, 1, "2025-03-31") for customer_id in (1, 3)
    ]
    earlier_rows.append((1, 202404, 0, 1, 1, "2025-06-01"))
    april_rows = [
        (customer_id, 202504, 1, 0, 0, "2025-05-01") for customer_id in (1, 2)
    ]
    return [*earlier_rows, (1, 202502, 0, 0, 1, "2025-03-31"), *april_rows]


@case
def identity_conflicts(tables):
    shared_party_id = add_person(tables, 1, "one party")
    tables.add(
        "party_relation",
        party_id=2,
        child_party_id=shared_party_id,
        party_rltd_rsn_cd=4,
    )
    add_person(tables, 3, "two systems")
    add_person(tables, 4, "two systems", system=100)
    for _ in range(2):
        add_person(tables, 5, "one customer")
    return [("one party", 2, 1, 1), ("two systems", 2, 4, 0)]


@case
def assured_link_comparison(tables):
    add_person(tables, 1, "id")
    for number, customer_id in [("a", 1), ("a", None), ("b", 2), (None, 1)]:
        tables.add(
            "life_person",
            cpz=number,
            person_type="Life Assured",
            ni_number="id",
            customerid=customer_id,
        )
    tables.add(
        "life_person", cpz="c", person_type="Payer", ni_number="id", customerid=1
    )
    return [
        ("a", 1, 1, 2, "both"),
        ("b", 1, 0, 1, "matched_only"),
        ("b", 2, 1, 0, "direct_only"),
    ]


@case
def customer_active_portfolio(tables):
    for customer_id in (1, 1, 2):
        tables.add("customer_base", customerid=customer_id, month_id=202504)
    tables.policy(1, MOTOR, times=2)
    tables.policy(1, MOTOR, start="2025-04-29", end="2025-04-30", premium=20)
    tables.policy(1, MOTOR, end="2025-04-29", premium=7)
    tables.policy(2, MOTOR, start="2025-04-30")
    tables.policy(3, MOTOR)
    return [(1, 2, 120, 1), (2, 0, 0, 1826)]


@case
def expiring_policies(tables):
    for number, end in {
        "a": "2025-04-30",
        "b": "2025-06-29",
        "c": "2025-06-30",
        "d": "2025-05-31",
    }.items():
        tables.policy(1, MOTOR, number=number, end=end)
    tables.add("policy_register", cpz="d", dat_storna="20250520")
    for print_date in ("20250331", "20250401"):
        tables.add("reminder", cpz="a", d_tlac_upom=print_date)
    add_claim(tables, "b", "20250405", 1, "20250410", times=2)
    return [(1, "a", 0, 100, 1, 0), (1, "b", 60, 100, 0, 2)]


@case
def loss_ratio_by_product(tables):
    tables.policy(1, MOTOR, number="a", times=2)
    tables.policy(2, MOTOR, premium=300)
    for occurred, payout in {
        "20240430": 999,
        "20240501": 40,
        "20250101": None,
        "20250430": 60,
    }.items():
        add_claim(tables, "a", occurred, payout)
    add_claim(tables, tables.policy(1, MOTOR, status=CANCELLED), "20250101", 999)
    add_claim(tables, tables.policy(1, HOME, premium=None), "20250101", 5)
    return [("411", 2, 3, 400, 100, 0.25), ("511", 1, 1, 0, 5, 0)]


@case
def regional_exposure(tables):
    for municipality, region in enumerate(["West", "East"]):
        tables.add("postcode", zip="on the border", code_municipality=municipality)
        tables.add("municipality", kod_obce=municipality, nazov_oblasti=region)
    tables.add(
        "property_detail", 2, cpz="a", region_ins_reality="on the border", flg_pool=1
    )
    for number in ("a", "b"):
        tables.add("property_detail", cpz=number, region_ins_reality="unknown")
    tables.add("property_area", 2, cpz="a", m2=30)
    add_claim(tables, "a", None, 9)
    return [("West", 1, 1, 60, 1, 9), ("East", 1, 1, 60, 1, 9), (None, 1, 0, 0, 0, 0)]


@case
def portfolio_by_month(tables):
    tables.policy(1, MOTOR, start="2025-01-31", end="2025-03-31", times=2)
    tables.policy(1, MOTOR, start="2025-02-01", canceled="2025-04-30", premium=50)
    tables.policy(1, HOME, end="2024-06-01")
    return [
        (202405, HOME, 1, 100),
        (202501, MOTOR, 1, 100),
        (202502, MOTOR, 2, 150),
        (202503, MOTOR, 1, 50),
    ]


@case
def contract_changes(tables):
    tables.policy(1, MOTOR)
    tables.add(
        "contract_value",
        cont_id=1000,
        meas_cd=30655,
        cont_val_am=150,
        start_dt="2025-04-01",
    )
    tables.policy(2, MOTOR, status_since="2025-04-30")
    tables.policy(3, MOTOR, status=CANCELLED, status_since="2020-04-15")
    tables.policy(4, MOTOR, status=CANCELLED)
    tables.add(
        "contract_status", cont_id=1006, cont_stat_type_cd=OPEN, start_dt="2025-04-15"
    )
    tables.policy(5, MOTOR, status_since="2025-03-31")
    return [
        (1000, 1, "premium", 1, 1, 100, 150),
        (1002, 2, "added", None, 1, None, 100),
        (1004, 3, "removed", 0, None, 100, None),
        (1006, 4, "status", 0, 1, 100, 100),
    ]


@case
def claims_at_occurrence(tables):
    tables.policy(1, MOTOR, number="a", start="2024-01-01", end="2025-01-01")
    tables.add(
        "contract_value",
        cont_id=1000,
        meas_cd=30655,
        cont_val_am=120,
        start_dt="2025-01-01",
    )
    add_claim(tables, "a", "20240101", times=2)
    for number, occurred in [("a", "20250101"), ("b", "20250101"), ("a", "")]:
        add_claim(tables, number, occurred)
    return [
        ("a", "2024-01-01", 2, 1, 1, 100),
        ("a", "2025-01-01", 1, 1, 0, 120),
        ("b", "2025-01-01", 1, 0, 0, None),
    ]


@case
def history_rolling_windows(tables):
    columns = (
        "sum_payout_ins_m",
        "c_claim_ins_m",
        "i_owed_ins_m",
        "c_active_ins",
        "sum_payment_year_ins",
    )
    values_by_month = {
        202404: (1, 1, 1, 1, 100),
        202407: (2, 0, 0, 2, 150),
        202408: (4, 0, 0, 3, 0),
        202504: (8, 0, 0, 0, 0),
    }
    for month, values in values_by_month.items():
        tables.add(
            "history", 2, customerid=1, month_id=month, **dict(zip(columns, values))
        )
    return [
        (1, 202404, 1, 1, 1, 1, 1, 1, 1, 0),
        (1, 202407, 2, 3, 0, 1, 0, 1, 2, 0.5),
        (1, 202408, 6, 7, 0, 1, 0, 1, 1, 0),
        (1, 202504, 8, 14, 0, 0, 0, 0, 0, 0),
    ]


@case
def month_restatement(tables):
    for customer_id, load_date in {1: "2025-05-01", 2: "2025-04-30"}.items():
        tables.add("customer_base", customerid=customer_id, month_id=202504)
        number = tables.policy(customer_id, MOTOR)
        reminder = dict(d_tlac_upom="20250415", typ_upom="U1", dlzne_poistne=30)
        tables.add("reminder", cpz=number, load_dt=load_date, **reminder)
    flag_rows = [
        (1, f"i_{kind}_ins_{window}", 0, 1)
        for kind in ("reminder", "owed")
        for window in "mqy"
    ]
    return [(1, "sum_owed_ins_m", 0, 30), *flag_rows]


@case
def stream_claim_totals(tables):
    add_claim(tables, "a", "20250401", 10, "20250430", times=2)
    add_claim(tables, "a", "20250401", 0, "20250402")
    add_claim(tables, "a", "20250401", None, "20250402", likvidny=DENIED_OUTCOME)
    add_claim(tables, "a", "20250430", 99, "20250501")
    add_claim(tables, "a", "20240101", 5, "20240102", load_dt="2025-07-01")
    return [("a", 202504, 4, 2, 2, 20), ("a", 202401, 1, 1, 0, 5)]


@case
def stream_cancellation_upsert(tables):
    tables.add("motor_cancellation", cpz="a", dat_storna="00000000")
    tables.add("policy_register", cpz="a", dat_storna="20250101", load_dt="2025-07-01")
    for cancel_date, load_date in {
        "20250102": "2025-02-01",
        "20250103": "2025-03-01",
        "20250104": "2025-03-01",
    }.items():
        tables.add(
            "pending_cancellation", cpz="a", dat_storna=cancel_date, load_dt=load_date
        )
    return [("a", "pending_cancellation", "2025-01-03", "2025-03-01")]


@case
def stream_reminder_arrears(tables):
    motor_policy = tables.policy(1, MOTOR)
    home_policy = tables.policy(1, HOME)
    tables.add(
        "reminder", 2, cpz=motor_policy, d_tlac_upom="20250401", dlzne_poistne=10
    )
    tables.add(
        "reminder",
        cpz=motor_policy,
        d_tlac_upom="20250401",
        dlzne_poistne=10,
        load_dt="2025-06-01",
    )
    tables.add("reminder", cpz=home_policy, d_tlac_upom="20250430", dlzne_poistne=5)
    tables.add("reminder", cpz=home_policy, d_tlac_upom="20250501")
    tables.add("reminder", cpz="unknown", d_tlac_upom="20250401", dlzne_poistne=99)
    return [(1, 202504, 2, 2, 15, "2025-04-30"), (1, 202505, 1, 1, 0, "2025-05-01")]


@case
def stream_reminders_before_cancellation(tables):
    tables.add("motor_cancellation", 2, cpz="a", dat_storna="20250401")
    for print_date in ("20241231", "20250101", "20250401", "20250401", "20250402"):
        tables.add("reminder", cpz="a", d_tlac_upom=print_date)
    return [("a", "2025-04-01", "2025-01-01", 90), ("a", "2025-04-01", "2025-04-01", 0)]


@pytest.fixture(scope="module")
def outcomes(request, spark, tmp_path_factory):
    """Run the selected cases on four threads, since query planning dominates runtime on small tables."""
    root = tmp_path_factory.mktemp("reports")

    def run_case(name):
        tables = Tables()
        tables.product(MOTOR, 3200, 3220)
        tables.product(HOME, 3200, 3250)
        for code, status in {OPEN: "In force", CANCELLED: CANCELLED_STATUS}.items():
            tables.add("status_type", cont_stat_type_cd=code, cont_stat_type_ds=status)
        expected = CASES[name](tables)
        rows = QUERIES[name](spark, tables.write(root / name)).collect()
        actual = [
            tuple(str(value) if isinstance(value, date) else value for value in row)
            for row in rows
        ]
        return actual, expected

    items = [item for item in request.session.items if "outcomes" in item.fixturenames]
    selected = [item.callspec.params["name"] for item in items]
    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(run_case, name) for name in selected}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", CASES)
def test_query_returns_expected_rows(outcomes, name):
    actual, expected = outcomes[name].result()
    assert Counter(actual) == Counter(expected)
