"""Schemas and backing tables of the 33 named sources.

Sources that share a table are distinguished by its ``src_name`` column.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

SOURCE_COLUMN = "src_name"

ID = "bigint"
COUNT = "bigint"
INT = "int"
TEXT = "string"
DATE = "date"
AMOUNT = "decimal(18,2)"
TOTAL = "decimal(28,2)"

# A versioned row is valid from start_dt (inclusive) to end_dt (exclusive).
VERSION_COLUMNS = {"start_dt": DATE, "end_dt": DATE}

# String columns in which the feeds deliver dates as yyyyMMdd.
COMPACT_DATE_COLUMNS = (
    "dat_storna",
    "d_vzniku_pu",
    "dat_hlasenia_pu",
    "d_revidacie",
    "d_tlac_upom",
)

# The features that a run reads back from earlier months.
STORED_FEATURES = {
    "sum_payment_year_ins": AMOUNT,
    "sum_payout_ins_m": AMOUNT,
    "i_work_travel_ins": INT,
    "i_owed_ins_m": INT,
    "i_reminder_ins_m": INT,
    "c_active_ins": COUNT,
    "c_opened_ins": COUNT,
    "c_claim_ins_m": COUNT,
    "c_claim_denied_ins_m": COUNT,
    "c_risk_life_ins": COUNT,
    "c_invest_life_ins": COUNT,
    "c_reg_expenses_ins": COUNT,
    "c_opened_risk_life_ins": COUNT,
    "c_opened_invest_life_ins": COUNT,
    "c_opened_reg_expenses_ins": COUNT,
    "sum_duration_travel_ins": COUNT,
}


@dataclass(frozen=True)
class SourceSchema:
    """A source's name, backing table, and column names and types."""

    name: str
    table: str
    columns: dict[str, str]

    @property
    def shares_table(self) -> bool:
        return self.name != self.table

    @property
    def versioned(self) -> bool:
        return VERSION_COLUMNS.keys() <= self.columns.keys()


_CANCELLATION_COLUMNS = dict(cpz=TEXT, dat_storna=TEXT, load_dt=DATE)

_COLUMNS_BY_TABLE = {
    "party": {
        "party": dict(
            party_id=ID, src_syst_cd=INT, party_subtp_cd=INT, party_src_val=TEXT
        ),
    },
    "party_version": {
        "party_relation": dict(
            party_id=ID, child_party_id=ID, party_rltd_rsn_cd=INT, **VERSION_COLUMNS
        ),
        "person": dict(
            party_id=ID,
            party_indiv_rc=TEXT,
            party_indiv_close_dt=DATE,
            **VERSION_COLUMNS,
        ),
        "party_contract": dict(
            party_id=ID, cont_id=ID, party_role_cd=INT, **VERSION_COLUMNS
        ),
    },
    "contract": {
        "contract": dict(
            cont_id=ID,
            cont_acct=TEXT,
            src_syst_cd=INT,
            cont_type_cd=INT,
            cont_single_acct_in=TEXT,
        ),
    },
    "contract_version": {
        "contract_terms": dict(
            cont_id=ID,
            cont_gen_sign_dt=DATE,
            cont_gen_open_dt=DATE,
            cont_gen_matur_dt=DATE,
            **VERSION_COLUMNS,
        ),
        "contract_product": dict(cont_id=ID, prod_id=ID, **VERSION_COLUMNS),
        "contract_status": dict(cont_id=ID, cont_stat_type_cd=INT, **VERSION_COLUMNS),
        "contract_value": dict(
            cont_id=ID, meas_cd=INT, cont_val_am=AMOUNT, **VERSION_COLUMNS
        ),
        "contract_date_history": dict(
            cont_id=ID, meas_cd=INT, cont_dt_hist_dt=DATE, **VERSION_COLUMNS
        ),
        "contract_date_current": dict(cont_id=ID, meas_cd=INT, cont_dt_actl_dt=DATE),
        "contract_relation": dict(
            cont_id=ID, child_cont_id=ID, etl_src_syst_cd=INT, cont_rltd_rsn_cd=INT
        ),
    },
    "card_record": {
        "card": dict(card_id=ID, month_id=INT, account_owner=ID, prod_id_card=ID),
        "card_service": dict(card_id=ID, prod_id=ID, **VERSION_COLUMNS),
    },
    "customer_snapshot": {
        "customer_base": dict(customerid=ID, month_id=INT),
        "history": dict(customerid=ID, month_id=INT, **STORED_FEATURES),
    },
    "code_book": {
        "product": dict(
            prod_id=ID, prod_src_val=TEXT, prod_type_cd=INT, src_syst_cd=INT
        ),
        "product_name": dict(prod_id=ID, prod_nm_cz=TEXT, **VERSION_COLUMNS),
        "product_hierarchy": dict(prod_id=ID, child_prod_id=ID, **VERSION_COLUMNS),
        "product_category": dict(
            prod_src_val=TEXT,
            src_syst_cd=INT,
            src_syst_dsc=TEXT,
            prod_dsc=TEXT,
            lvl2_category=INT,
            lvl3_category=INT,
            lvl4_category=INT,
        ),
        "status_type": dict(
            cont_stat_type_cd=INT, cont_stat_type_ds=TEXT, **VERSION_COLUMNS
        ),
        "postcode": dict(zip=TEXT, code_municipality=ID),
        "municipality": dict(kod_obce=ID, nazov_oblasti=TEXT),
    },
    "cancellation": {
        "motor_cancellation": _CANCELLATION_COLUMNS,
        "pending_cancellation": _CANCELLATION_COLUMNS,
        "policy_register": _CANCELLATION_COLUMNS,
    },
    "claim": {
        "claim": dict(
            cpz=TEXT,
            d_vzniku_pu=TEXT,
            dat_hlasenia_pu=TEXT,
            d_revidacie=TEXT,
            plnenie=AMOUNT,
            likvidny=TEXT,
            typ_pu_popis=TEXT,
            load_dt=DATE,
        ),
    },
    "reminder": {
        "reminder": dict(
            cpz=TEXT,
            d_tlac_upom=TEXT,
            typ_upom=TEXT,
            dlzne_poistne=AMOUNT,
            load_dt=DATE,
        ),
    },
    "policy_detail": {
        "travel_detail": dict(
            cpz=TEXT,
            ins_territory=TEXT,
            risk_type=TEXT,
            luggage_ins_amt=AMOUNT,
            variant=TEXT,
        ),
        "property_detail": dict(
            cpz=TEXT,
            house_ins_type=INT,
            region_ins_reality=TEXT,
            flg_liability=INT,
            package_type=TEXT,
            flg_pool=INT,
        ),
        "property_area": dict(cpz=TEXT, popis=TEXT, m2=AMOUNT),
    },
    "policy_person": {
        "travel_person": dict(cpz=TEXT, osobavztah=TEXT, kod_rc=TEXT),
        "life_person": dict(
            cpz=TEXT, person_type=TEXT, sex=TEXT, ni_number=TEXT, customerid=ID
        ),
    },
}

SCHEMAS = {
    name: SourceSchema(name, table, columns)
    for table, sources in _COLUMNS_BY_TABLE.items()
    for name, columns in sources.items()
}
SOURCES_BY_TABLE = {
    table: tuple(sources) for table, sources in _COLUMNS_BY_TABLE.items()
}

# Small, slowly changing reference data for products, statuses and locations.
CODE_BOOK_SOURCES = SOURCES_BY_TABLE["code_book"]
# Feeds delivered by the insurer. They identify a contract by its number (cpz), not by its warehouse id.
FEEDS = tuple(name for name, schema in SCHEMAS.items() if "cpz" in schema.columns)
# Feeds with a load date per row, whose rows can therefore count as late-arriving for a month.
DATED_FEEDS = tuple(name for name in FEEDS if "load_dt" in SCHEMAS[name].columns)


def source_columns(names: Iterable[str]) -> dict[str, str]:
    """Return the combined column names and types of the given sources."""
    return {
        column: dtype
        for name in names
        for column, dtype in SCHEMAS[name].columns.items()
    }


def table_columns(table: str) -> dict[str, str]:
    """Return the required column names and types of a stored table."""
    names = SOURCES_BY_TABLE[table]
    return source_columns(names) | (
        {SOURCE_COLUMN: TEXT} if SCHEMAS[names[0]].shares_table else {}
    )


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string for Spark readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())
