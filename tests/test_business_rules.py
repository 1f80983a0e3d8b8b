"""Hand-worked cases for the rules that are easy to get wrong. Each case is one made-up customer.

The run is as of 2025-04-30: the month is the 30 days after 2025-03-31, and the cap is 1826 days.
"""

from __future__ import annotations

import pytest

from covermart.plans.features import layout
from covermart.plans.features.queries import customer_features
from covermart.rules import DENIED_OUTCOME
from covermart.sources.schemas import STORED_FEATURES
from tests.support import Tables

DAYS_CAP = 1826
LIFE = 111
EXPENSES = 121
TRAVEL = 211
CARD = 301
MOTOR = 411
HOME = 511
UNSORTED = 905
CANCELLED, AWAITING_CHECK, UNDESCRIBED = 2, 3, 4
TIERS = {"Standard": 31, "Standard family": 32, "Exclusive": 33, "Exclusive family": 34}
GOLD_CARD, BANK = 40, 999

CASES = []


def register_case(**expected):
    """Register a function that adds one customer's rows, with the features that they must give."""

    def register(build):
        CASES.append(pytest.param(len(CASES) + 1, build, expected, id=build.__name__))
        return build

    return register


def add_claim(tables, number, payout, occurred="20250405", reviewed="20250410", **more):
    dates = {
        "d_vzniku_pu": occurred,
        "dat_hlasenia_pu": occurred,
        "d_revidacie": reviewed,
    }
    tables.add("claim", cpz=number, plnenie=payout, **dates, **more)


def stored(tables, customer, month, **features):
    tables.add(
        "history",
        customerid=customer,
        month_id=month,
        **dict.fromkeys(STORED_FEATURES, 0) | features,
    )


def add_card(tables, customer, tier, product=None, spans=({},)):
    card_id = len(tables.rows["card_record"])
    tables.add(
        "card",
        card_id=card_id,
        month_id=202504,
        account_owner=customer,
        prod_id_card=product,
    )
    for span in spans:
        tables.add("card_service", card_id=card_id, prod_id=TIERS[tier], **span)


def add_person(tables, customer, national_id, system=100):
    party = tables.party(customer, system)
    tables.add(
        "person",
        party_id=party,
        party_indiv_rc=national_id,
        party_indiv_close_dt="2999-12-31",
    )


@register_case(
    **{
        name: DAYS_CAP if name.startswith(("recency_", "d_end_", "day_end")) else 0
        for name in layout.FEATURES
    }
)
def a_customer_without_anything_has_caps_and_zeros(tables, customer):
    pass


@register_case(c_active_ins=1, c_closed_mtpl_ins=2)
def a_status_awaiting_a_check_is_open_and_an_undescribed_one_is_not(tables, customer):
    for status in (CANCELLED, AWAITING_CHECK, UNDESCRIBED):
        tables.policy(customer, MOTOR, status=status)


@register_case(c_total_ins=2)
def contracts_cancelled_before_the_horizon_are_forgotten(tables, customer):
    tables.policy(customer, MOTOR, status=CANCELLED, status_since="2020-04-29")
    tables.policy(customer, MOTOR, "2015-01-01", "2020-04-29", status=CANCELLED)
    tables.policy(
        customer, MOTOR, end=None, status=CANCELLED, status_since="2020-04-30"
    )
    tables.policy(customer, MOTOR, "2015-01-01", "2016-01-01")


@register_case(c_active_ins=1, i_canceled_ins=1, recency_canceled_ins=10)
def the_best_feed_and_not_the_earliest_date_cancels_and_the_policy_stays_active(
    tables, customer
):
    number = tables.policy(customer, MOTOR)
    tables.add("motor_cancellation", cpz=number, dat_storna="20250420")
    tables.add("policy_register", cpz=number, dat_storna="20250405")


@register_case(c_active_ins=0, c_canceled_total_ins=0, recency_canceled_ins=60)
def an_older_cancellation_is_recent_but_not_counted(tables, customer):
    tables.policy(customer, MOTOR, canceled="2025-03-01")


@register_case(c_active_ins=0, recency_canceled_ins=DAYS_CAP, day_end_ins=DAYS_CAP)
def a_policy_without_an_end_is_inactive_and_loses_its_cancel_date(tables, customer):
    tables.policy(customer, MOTOR, end=None, canceled="2025-03-01")


@register_case(c_active_ins=1, c_mtpl_ins=0, d_end_mtpl_ins=0)
def a_policy_that_ends_today_is_active_but_not_running(tables, customer):
    tables.policy(customer, MOTOR, end="2025-04-30")


@register_case(
    c_active_ins=2,
    c_total_ins=1,
    sum_payment_year_ins=200,
    sum_payout_ins_m=30,
    recency_payout_ins=20,
)
def different_claims_multiply_their_policy(tables, customer):
    number = tables.policy(customer, MOTOR)
    add_claim(tables, number, 10)
    add_claim(tables, number, 20)


@register_case(c_active_ins=1, sum_payment_year_ins=100, sum_payout_ins_m=10)
def equal_claims_count_once(tables, customer):
    add_claim(tables, tables.policy(customer, MOTOR), 10, times=2)


@register_case(c_active_ins=6, sum_payout_ins_m=90, sum_owed_ins_m=12, i_owed_ins_m=1)
def claims_and_reminders_multiply_each_other(tables, customer):
    number = tables.policy(customer, MOTOR)
    for payout in (10, 20):
        add_claim(tables, number, payout)
    for owed in (1, 2, 3):
        tables.add(
            "reminder",
            cpz=number,
            d_tlac_upom="20250430",
            typ_upom="U1",
            dlzne_poistne=owed,
        )


@register_case(c_claim_ins_m=0, i_reminder_ins_m=0)
def events_from_before_the_month_do_not_count(tables, customer):
    number = tables.policy(customer, MOTOR)
    add_claim(tables, number, 10, occurred="20250320")
    tables.add("reminder", cpz=number, d_tlac_upom="20250331", typ_upom="U1")


@register_case(c_claim_denied_ins_m=2, i_claim_denied_ins_q=1)
def a_denial_is_the_padded_label_or_a_payout_of_zero(tables, customer):
    for payout, outcome in [
        (5, DENIED_OUTCOME),
        (5, "Nelikvidny"),
        (0, None),
        (None, None),
    ]:
        add_claim(tables, tables.policy(customer, MOTOR), payout, likvidny=outcome)


@register_case(sum_payout_ins_m=7)
def feeds_find_a_contract_by_its_normalised_number(tables, customer):
    tables.policy(customer, MOTOR, number="777-000-111")
    add_claim(tables, "777000111", 7)
    add_claim(tables, "777-000-111", 100)


@register_case(day_end_ins=40, d_end_mtpl_ins=10)
def days_to_the_end_take_the_latest_policy(tables, customer):
    tables.policy(customer, MOTOR, end="2025-05-10")
    tables.policy(customer, MOTOR, end="2025-06-09")


@register_case(day_end_ins=DAYS_CAP, recency_end_ins=DAYS_CAP)
def an_ended_and_a_running_policy_force_both_end_features_to_the_cap(tables, customer):
    tables.policy(customer, MOTOR, end="2025-05-10")
    tables.policy(customer, MOTOR, end="2025-04-25")


@register_case(c_opened_mtpl_ins=1, c_total_ins=2)
def policies_that_start_on_a_run_date_are_never_opened(tables, customer):
    for start in ("2025-03-31", "2025-04-01", "2025-04-30"):
        tables.policy(customer, MOTOR, start)


@register_case(c_reg_expenses_ins=1, i_life_ins_q=1, i_nonlife_ins_q=1)
def regular_expenses_cover_counts_once_so_a_second_looks_like_nonlife(tables, customer):
    tables.policy(customer, EXPENSES)
    tables.policy(customer, EXPENSES)


@register_case(sum_payment_year_life_ins=100, sum_payment_year_nonlife_ins=0)
def a_product_without_a_category_counts_as_life(tables, customer):
    tables.policy(customer, UNSORTED)


@register_case(c_payment_year_ins=15, c_monthly_payment_ins=1, c_biyearly_payment_ins=0)
def payment_frequency_rounds_half_up_and_skips_a_zero_instalment(tables, customer):
    for instalment in (10, 48, 0):
        tables.policy(customer, MOTOR, premium=120, instalment=instalment)


@register_case(sum_duration_travel_ins=10)
def a_trip_counts_only_if_most_of_it_lies_in_the_month(tables, customer):
    for start, end in [("03-29", "04-10"), ("03-11", "04-05"), ("03-01", "03-10")]:
        tables.policy(customer, TRAVEL, f"2025-{start}", f"2025-{end}")


@register_case(
    max_c_person_ins=8,
    avg_c_person_ins=4,
    max_c_small_child_ins=2,
    max_c_teen_ins=1,
    max_c_senior_ins=2,
)
def travellers_are_banded_by_age_and_averaged_over_all_policies(tables, customer):
    number = tables.policy(customer, TRAVEL)
    tables.policy(customer, MOTOR)
    for national_id in [
        *(f"{yy}01010000" for yy in ("25", "13", "12", "07", "60", "59")),
        "26",
        "2001010",
    ]:
        tables.add(
            "travel_person", cpz=number, osobavztah="Poistený", kod_rc=national_id
        )


@register_case(
    c_household_property_west_ins=1,
    c_household_property_east_ins=1,
    sum_area_ins=140,
    max_area_ins=70,
)
def a_postcode_in_two_regions_doubles_the_property(tables, customer):
    number = tables.policy(customer, HOME)
    tables.add("property_detail", cpz=number, region_ins_reality="90001")
    for label, area in [
        ("Byt (plocha)", 50),
        ("Stavba - obývaná plocha", 20),
        ("Domacnost byt m2", 9),
    ]:
        tables.add("property_area", cpz=number, popis=label, m2=area)
    for code, region in enumerate(["Západné Slovensko", "Východné Slovensko"]):
        tables.add("postcode", zip="90001", code_municipality=code)
        tables.add("municipality", kod_obce=code, nazov_oblasti=region)


@register_case(
    c_card_travel_ins=4,
    c_total_ins=1,
    payment_card_travel_ins=10 + 10 + 30 + 40,
    i_family_travel_ins=1,
)
def cards_share_one_number_and_are_priced_by_position(tables, customer):
    for tier in TIERS:
        add_card(tables, customer, tier)


@register_case(c_active_ins=2, payment_card_travel_ins=30, c_claim_ins_m=0)
def only_the_standard_tier_is_free_on_a_gold_card_and_cards_have_no_claims(
    tables, customer
):
    add_card(tables, customer, "Standard", GOLD_CARD)
    add_card(tables, customer, "Exclusive", GOLD_CARD)
    add_claim(tables, "-1", 10)


@register_case(c_card_travel_ins=1, d_end_card_travel_ins=62)
def a_card_is_covered_in_the_gap_between_two_versions(tables, customer):
    spans = [
        {"start_dt": f"2025-0{month}-01", "end_dt": f"2025-0{month + 1}-01"}
        for month in (1, 6)
    ]
    add_card(tables, customer, "Standard", spans=spans)


@register_case(c_active_ins=2, c_total_ins=1, i_active_ins=1, sum_payment_year_ins=200)
def a_customer_listed_twice_has_every_fact_twice(tables, customer):
    tables.add("customer_base", customerid=customer, month_id=202504)
    tables.policy(customer, MOTOR)


@register_case(c_opened_ins=3, rel_change_payment_year_ins_q=0)
def a_missed_month_is_not_replaced_by_its_neighbour(tables, customer):
    for _ in range(3):
        tables.policy(customer, MOTOR)
    stored(tables, customer, 202502, c_active_ins=3, sum_payment_year_ins=100)


@register_case(c_opened_ins=0, i_opened_ins=0, rel_change_payment_year_ins_q=0.5)
def premium_is_compared_with_three_months_ago(tables, customer):
    tables.policy(customer, MOTOR, premium=150)
    stored(tables, customer, 202501, sum_payment_year_ins=100)
    stored(tables, customer, 202503, c_active_ins=2)


@register_case(c_claim_ins_q=8 + 16, c_claim_ins_y=2 + 4 + 8 + 16)
def stored_months_enter_and_leave_the_windows_and_copies_count_once(tables, customer):
    for power, month in enumerate([202404, 202405, 202501, 202502, 202503, 202504]):
        stored(tables, customer, month, c_claim_ins_m=2**power, times=2)


@register_case(i_claim_denied_ins_q=3)
def earlier_denials_are_summed_into_the_flag(tables, customer):
    stored(tables, customer, 202502, c_claim_denied_ins_m=1)
    stored(tables, customer, 202503, c_claim_denied_ins_m=2)


@register_case(i_opened_life_ins_q=0, i_opened_life_ins_y=1)
def held_regular_expenses_cover_counts_as_opened_over_a_year(tables, customer):
    stored(tables, customer, 202503, c_reg_expenses_ins=1)


@register_case(i_life_ins_q=0)
def a_stored_test_fails_if_one_of_its_sums_has_no_value(tables, customer):
    stored(tables, customer, 202503, c_risk_life_ins=1, c_invest_life_ins=None)


@register_case(i_life_assured_ins=1, i_key_employee_ins=1, c_total_ins=0)
def an_employee_is_assured_on_the_policy_of_a_company(tables, customer):
    number = tables.policy(BANK, LIFE)
    add_person(tables, customer, "8001010001")
    add_person(tables, BANK, "8001010001")
    tables.add(
        "life_person", cpz=number, person_type="Life Assured", ni_number="8001010001"
    )
    tables.add("life_person", cpz=number, person_type="Payer", sex="C")


@register_case(i_life_assured_ins=0)
def a_national_id_belongs_to_the_party_of_the_lowest_system(tables, customer):
    add_person(tables, customer, "8001010002", system=100)
    add_person(tables, BANK, "8001010002", system=1)
    number = tables.policy(BANK, LIFE)
    tables.add(
        "life_person", cpz=number, person_type="Life Assured", ni_number="8001010002"
    )


def make_code_book() -> Tables:
    tables = Tables()
    for code, level3 in {
        LIFE: 3110,
        EXPENSES: 3120,
        TRAVEL: 3210,
        MOTOR: 3220,
        HOME: 3250,
    }.items():
        tables.product(code, level3 // 100 * 100, level3)
    tables.product(CARD, 3200, 3210, 3213)
    tables.product(GOLD_CARD, 1100, 1120, 1122)
    tables.add("product", prod_id=UNSORTED, prod_src_val=str(UNSORTED), src_syst_cd=790)
    for code, status in enumerate(
        ["In force", "Storno pojistky", "Awaiting check", None], start=1
    ):
        tables.add("status_type", cont_stat_type_cd=code, cont_stat_type_ds=status)
    tables.add("product_name", prod_id=30, prod_nm_cz="Card services")
    for tier, product in TIERS.items():
        tables.add("product", prod_id=product, prod_type_cd=16)
        tables.add("product_name", prod_id=product, prod_nm_cz=tier)
        tables.add("product_hierarchy", prod_id=30, child_prod_id=product)
    for instalment in (10, 10, 20, 30, 40):
        tables.policy(BANK, CARD, "2025-04-15", instalment=instalment)
    return tables


@pytest.fixture(scope="module")
def features(spark, tmp_path_factory):
    tables = make_code_book()
    for customer, build, _ in (entry.values for entry in CASES):
        tables.add("customer_base", customerid=customer, month_id=202504)
        build(tables, customer)
    rows = customer_features(
        spark, tables.write(tmp_path_factory.mktemp("cases"))
    ).collect()
    assert len(rows) == len(CASES)
    return {row.customerid: row for row in rows}


@pytest.mark.parametrize(("customer", "build", "expected"), CASES)
def test_case(features, customer, build, expected):
    assert {name: features[customer][name] for name in expected} == expected
