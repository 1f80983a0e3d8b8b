"""Generate synthetic, deliberately corrupt source tables with frequent data quality issues.

Values are sampled from small pools, so keys collide, validity intervals overlap and dates fall on the
boundaries of the default period. In shared tables, other sources' columns hold random values, not nulls.
"""

from __future__ import annotations

import random
import unicodedata
from itertools import chain

from covermart import rules
from covermart.sources.schemas import SCHEMAS, STORED_FEATURES, table_columns
from tests.support import ALWAYS_VALID, Tables

PARTIES = range(1, 121)
CONTRACTS = range(101, 301)
CARDS = range(1, 26)
CONTRACT_NUMBERS = [
    *(f"{n:09}" for n in range(1, 60)),
    *(
        "000-000-001",
        "000-000-030",
        "000000002-01",
        "000000031-7",
        "0000000030-1",
        "00-3",
        "000000004 ",
    ),
    *("-1", "", "čísło-1", "000000030", "000000031", None),
]
PAST_DATES = [
    "2015-06-01",
    "2020-04-29",
    "2020-04-30",
    "2024-09-30",
    "2025-03-20",
    "2025-03-31",
    "2025-04-01",
]
CURRENT_DATES = ["2025-04-12", "2025-04-29", "2025-04-30"]
FUTURE_DATES = [
    "2025-05-01",
    "2025-05-31",
    "2025-06-29",
    "2025-06-30",
    "2031-01-01",
    "2999-12-31",
]
ALL_DATES = [*PAST_DATES, *CURRENT_DATES, *FUTURE_DATES * 3, None]
COMPACT_DATE_VALUES = [
    *["20250401", "20250415", "20250430"] * 4,
    *("20240501", "20240430", "20250131", "20250331", "20250501", "20250620"),
    *(
        "20250431",
        "00000000",
        "2025-04-15",
        "2025041",
        "20250415 ",
        "20250415\n",
        "２０２５０４１５",
        "",
        None,
    ),
]
AMOUNTS = [
    "0",
    "10",
    "10",
    "20",
    "25",
    "48",
    "120",
    "120",
    "99.99",
    "-60",
    "0.01",
    "1234567890.12",
    None,
]
NATIONAL_IDS = [
    *(
        "0712310001",
        "0801010002",
        "1201010003",
        "1301010004",
        "2501010005",
        "2601010006",
        "5901010007",
    ),
    *(
        "600101008",
        "150101/0009",
        "150101010",
        "9999999999",
        "-501010011",
        "x1",
        "7",
        "",
        None,
    ),
]


def _labels_with_near_misses(*labels: str) -> list:
    """Return the valid labels, case, whitespace and Unicode variants of the first label, and None."""
    first = labels[0]
    return [
        *labels,
        *labels,
        first.upper(),
        f"{first} ",
        unicodedata.normalize("NFD", first),
        None,
    ]


def _flag_labels(flags: dict) -> list:
    return _labels_with_near_misses(*chain(*flags.values()))


VALUE_POOLS = {
    "party_id": PARTIES,
    "child_party_id": [*PARTIES, 99, None],
    "customerid": [*PARTIES, None],
    "account_owner": [*PARTIES, None],
    "cont_id": [*CONTRACTS, 999],
    "child_cont_id": [*CONTRACTS, 999, None],
    "card_id": CARDS,
    "start_dt": [*PAST_DATES * 3, *CURRENT_DATES, "2025-05-01", None],
    "end_dt": [*FUTURE_DATES, *["2999-12-31"] * 14, "2025-04-30", "2020-04-30", None],
    "load_dt": ["2025-03-02", "2025-04-30", "2025-04-30", "2025-05-01"],
    "month_id": [202504, 202504, 202505, 202506],
    "src_syst_cd": [*[790] * 12, 100, None],
    "etl_src_syst_cd": [790, 790, 100, None],
    "party_subtp_cd": [0, 0, 0, 1, None],
    "party_src_val": ["a", "b", None],
    "party_rltd_rsn_cd": [*[4] * 8, 5, None],
    "party_role_cd": [*[168] * 8, 1, None],
    "party_indiv_close_dt": [*FUTURE_DATES, "2025-04-30", None],
    **dict.fromkeys(["party_indiv_rc", "kod_rc", "ni_number"], NATIONAL_IDS),
    **dict.fromkeys(["cont_acct", "cpz"], CONTRACT_NUMBERS),
    "cont_type_cd": [*[3] * 8, 2, 2, 1, None],
    "cont_single_acct_in": ["Y", "Y", "y", None],
    "cont_gen_sign_dt": [*PAST_DATES * 2, "2025-04-30", None],
    "cont_gen_open_dt": [*PAST_DATES, *PAST_DATES, *CURRENT_DATES, "2025-05-01", None],
    **dict.fromkeys(
        ["cont_gen_matur_dt", "cont_dt_hist_dt", "cont_dt_actl_dt"], ALL_DATES
    ),
    **dict.fromkeys(
        ["prod_id", "child_prod_id", "prod_id_card"], [*range(1, 14), None]
    ),
    "cont_stat_type_cd": [*[1, 2, 3, 4] * 3, None],
    "cont_stat_type_ds": [
        "Running",
        "Running",
        "Running",
        "Storno pojistky",
        "storno pojistky ",
        None,
    ],
    "meas_cd": [30654, 30654, 30655, 30655, 30656, 6022, 6023, 8016, 8016, None],
    "cont_rltd_rsn_cd": [71, 71, 72, None],
    **dict.fromkeys(
        ["cont_val_am", "plnenie", "dlzne_poistne", "luggage_ins_amt", "m2"], AMOUNTS
    ),
    "prod_src_val": ["301", "3110", "3210", "3220", "905", None],
    "prod_type_cd": [16, 136, 5, None],
    "prod_nm_cz": _labels_with_near_misses(*rules.TIER_PRICE_POSITIONS),
    "src_syst_dsc": ["INSURANCE", "INSURANCE", "Insurance", None],
    "prod_dsc": ["Cover", "Cover", "Cover", "AutoLEASING", None],
    "lvl2_category": [3100, 3100, 3200, None],
    "lvl3_category": [
        3110,
        3120,
        3120,
        3130,
        3140,
        3210,
        3210,
        3210,
        3220,
        3230,
        3240,
        3250,
        3270,
        None,
    ],
    "lvl4_category": [None, None, None, None, 3213, 1122],
    **dict.fromkeys(
        ["zip", "region_ins_reality"],
        ["81101", "811 01", "04001", "97401", "01001", None],
    ),
    **dict.fromkeys(["code_municipality", "kod_obce"], [1, 2, 3, 4, None]),
    "nazov_oblasti": _flag_labels(rules.REGION_FLAGS),
    **dict.fromkeys(
        ["d_vzniku_pu", "dat_hlasenia_pu", "d_revidacie", "d_tlac_upom"],
        COMPACT_DATE_VALUES,
    ),
    "dat_storna": [*COMPACT_DATE_VALUES, *[None] * 30],
    "likvidny": [rules.DENIED_OUTCOME, "Nelikvidny", "Likvidny", None],
    "typ_pu_popis": _flag_labels(rules.CLAIM_TYPE_FLAGS),
    "typ_upom": ["U1", "U2", "", None],
    "ins_territory": _flag_labels(rules.TERRITORY_FLAGS),
    "risk_type": _flag_labels(rules.RISK_FLAGS),
    "variant": _flag_labels(rules.VARIANT_FLAGS),
    "house_ins_type": [0, 1, 2, 3, 4, None],
    **dict.fromkeys(["flg_liability", "flg_pool"], [0, 1, 2, -1, -1, None]),
    "package_type": ["basic", None],
    "popis": _labels_with_near_misses(*rules.AREA_LABELS.values()),
    "osobavztah": _labels_with_near_misses(*[rules.INSURED_ROLE] * 3),
    "person_type": _labels_with_near_misses(
        rules.ASSURED_ROLE, rules.ASSURED_ROLE, rules.PAYER_ROLE
    ),
    "sex": ["C", "C", "c", "F", None],
    **{name: [0, 0, 0, 1, 1, 3, -1, None] for name in STORED_FEATURES},
    **dict.fromkeys(
        ["sum_payment_year_ins", "sum_payout_ins_m"],
        ["0", "0", "80", "250.50", "-30", None],
    ),
}

# Row count per source: a default and its overrides.
DEFAULT_ROW_COUNT = 45
ROW_COUNTS = {
    **dict.fromkeys(
        ["party_contract", "contract_terms", "contract_product", "contract_status"], 400
    ),
    **dict.fromkeys(
        ["contract_date_current", "contract_date_history", "life_person"], 200
    ),
    **dict.fromkeys(
        ["party_relation", "person", "claim", "property_area", "travel_person"], 170
    ),
    **dict.fromkeys(
        ["product", "product_name", "product_hierarchy", "status_type", "municipality"],
        3,
    ),
    **dict.fromkeys(["product_category", "postcode"], 8),
    **dict.fromkeys(rules.CANCELLATION_FEEDS, 24),
    "customer_base": 400,
    "contract_value": 1_600,
}


def _add_valid_codes(add_row) -> None:
    """Add a valid lookup row for each product line, tier, status and region, alongside the random rows."""
    product_lines = [3110, 3120, 3130, 3210, 3220, 3230, 3240, 3250, 3270]
    insurer_fields = {"src_syst_cd": 790, "prod_type_cd": 16}
    for product_id, code in enumerate([*product_lines, 3210, 301, 301], start=1):
        add_row("product", prod_id=product_id, prod_src_val=str(code), **insurer_fields)
    for line in product_lines:
        add_row(
            "product_category",
            prod_src_val=str(line),
            lvl3_category=line,
            lvl4_category=None,
            **insurer_fields,
        )
    add_row(
        "product_category", prod_src_val="301", lvl4_category=3213, **insurer_fields
    )
    add_row(
        "product_category", prod_src_val="3210", lvl4_category=1122, src_syst_cd=100
    )
    for product_id, tier in enumerate([*rules.TIER_PRICE_POSITIONS] * 2, start=1):
        add_row("product_name", prod_id=product_id, prod_nm_cz=tier, **ALWAYS_VALID)
        add_row(
            "product_hierarchy", prod_id=1, child_prod_id=product_id, **ALWAYS_VALID
        )
    for code, status in enumerate(
        ["Running", "Paid up", rules.CANCELLED_STATUS], start=1
    ):
        add_row(
            "status_type",
            cont_stat_type_cd=code,
            cont_stat_type_ds=status,
            **ALWAYS_VALID,
        )
    for code, (region,) in enumerate(rules.REGION_FLAGS.values(), start=1):
        add_row("municipality", kod_obce=code, nazov_oblasti=region)
        add_row("postcode", code_municipality=code, zip=VALUE_POOLS["zip"][code])


def generate_random_tables(seed: int) -> Tables:
    """Generate random tables that guarantee only non-null keys, unique IDs and that duplicates are exact."""
    rng = random.Random(seed)
    tables = Tables()

    def add_row(source: str, allow_duplicates: bool = True, **overrides) -> None:
        table = SCHEMAS[source].table
        random_values = {
            name: rng.choice(VALUE_POOLS[name])
            for name in table_columns(table)
            if name != "src_name"
        }
        row = (
            random_values
            | {"src_name": source if rng.random() > 0.02 else "retired_source"}
            | overrides
        )
        tables.rows[table] += [row] * (
            rng.choice([1] * 8 + [2, 3]) if allow_duplicates else 1
        )

    for party_id in PARTIES:
        add_row("party", allow_duplicates=False, party_id=party_id)
        for month in (202404, 202405, 202412, 202413, 202501, 202502, 202503, 202504):
            if rng.random() < 0.7:
                add_row("history", customerid=party_id, month_id=month)
    for contract_id in CONTRACTS:
        add_row("contract", allow_duplicates=False, cont_id=contract_id)
    _add_valid_codes(add_row)
    for source in SCHEMAS:
        if source not in ("party", "contract", "history"):
            for _ in range(ROW_COUNTS.get(source, DEFAULT_ROW_COUNT)):
                add_row(
                    source,
                    **(
                        {"customerid": rng.choice(PARTIES)}
                        if source == "customer_base"
                        else {}
                    ),
                )
    for rows in tables.rows.values():
        rng.shuffle(rows)
    return tables
