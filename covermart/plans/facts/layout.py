"""The 79-column contract fact schema, shared by policies and card covers."""

from __future__ import annotations

from pyspark.sql import DataFrame

from covermart import rules
from covermart.period import Period
from covermart.sources.schemas import AMOUNT, COUNT, ID, INT, TEXT, TOTAL

# Column names and data types, in fact table order.
FACT_COLUMNS = {
    "monthid": INT,
    "customerid": ID,
    "cont_acct": TEXT,
    "active": INT,
    "prod_src_val": TEXT,
    "i_nonlife_ins": INT,
    "days_from_agreement": INT,
    "days_from_start": INT,
    "days_to_end": INT,
    "days_from_canceled": INT,
    "days_from_payout": INT,
    "i_canceled": INT,
    "payment_year": AMOUNT,
    "num_payment_year": COUNT,
    "capital_value": AMOUNT,
    **dict.fromkeys(rules.LINE_FLAGS, INT),
    **dict.fromkeys(rules.TERRITORY_FLAGS, INT),
    **dict.fromkeys(rules.RISK_FLAGS, INT),
    "travel_ins_luggage_amt": AMOUNT,
    "duration_travel_ins": INT,
    **dict.fromkeys(rules.VARIANT_FLAGS, INT),
    "num_insured": COUNT,
    "num_insured_children": COUNT,
    "num_insured_small_children": COUNT,
    "num_insured_teen_children": COUNT,
    "num_insured_senior": COUNT,
    **dict.fromkeys(rules.PROPERTY_TYPE_FLAGS, INT),
    "flg_liability": INT,
    "flg_pool": INT,
    **dict.fromkeys(rules.REGION_FLAGS, INT),
    **dict.fromkeys(rules.AREA_LABELS, TOTAL),
    "hlasenie_pu": INT,
    "vznik_pu": INT,
    "revidacia_pu": INT,
    "plnenie_pu": AMOUNT,
    "nelikvidna_pu": INT,
    **dict.fromkeys(rules.CLAIM_TYPE_FLAGS, INT),
    "leasing": INT,
    "reminder": INT,
    "sum_owed": AMOUNT,
}

# Columns where null means "unknown" and is preserved. Elsewhere it means "none" and gets a default.
NULLABLE_COLUMNS = (
    "customerid",
    "cont_acct",
    "prod_src_val",
    "days_to_end",
    "payment_year",
    "num_payment_year",
)

# A representative subset of the fact columns, small enough for manual inspection.
SUMMARY_COLUMNS = """
    monthid customerid cont_acct active prod_src_val i_nonlife_ins
    days_from_agreement days_from_start days_to_end days_from_canceled days_from_payout i_canceled
    payment_year num_payment_year capital_value
    card_travel_ins travel_ins travel_ins_luggage_amt duration_travel_ins travel_ins_family
    travel_ins_exclusive num_insured flg_liability household_property_ins_west byt_plocha
    hlasenie_pu plnenie_pu nelikvidna_pu reminder sum_owed
""".split()


def fact_defaults(period: Period) -> dict[str, int]:
    """Return the default values of the fact columns that do not default to 0."""
    return {
        "monthid": period.month_id,
        "days_from_canceled": period.cap,
        "days_from_payout": period.cap,
    }


def conform_to_fact_schema(df: DataFrame, period: Period) -> DataFrame:
    """Cast to the fact schema, using defaults for missing columns and for nulls in non-nullable columns."""
    input_columns = set(df.columns)
    defaults = fact_defaults(period)

    def build_column_expr(name: str) -> str:
        default = defaults.get(name, 0)
        if name not in input_columns:
            return str(default)
        return name if name in NULLABLE_COLUMNS else f"coalesce({name}, {default})"

    cast_exprs = (
        f"CAST({build_column_expr(name)} AS {data_type}) AS {name}"
        for name, data_type in FACT_COLUMNS.items()
    )
    return df.selectExpr(*cast_exprs)
