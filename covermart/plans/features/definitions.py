"""Current-month features, each defined as an aggregate over a customer's facts.

A feature group is a function that takes a period and returns features. To add a feature, define it in
its group and list it in ``layout``. Its filter references policy-level fact columns. Its value is either
an expression over those columns or a single detail column, which can be added in ``DERIVED_DETAILS``.
"""

from __future__ import annotations

from covermart.operators.aggregates import (
    DISTINCT,
    EVERY_ROW,
    MAX,
    MIN,
    SUM,
    Feature,
    Measure,
)
from covermart.period import Period
from covermart.sources.schemas import COUNT, INT, TOTAL

# Product lines that features are broken down by, mapped to their flag columns in the fact table.
LINES = {
    "travel": "travel_ins",
    "mtpl": "mtpl_ins",
    "casco": "casco_ins",
    "household_property": "household_property_ins",
    "reg_expenses": "reg_expenses_ins",
    "card_travel": "card_travel_ins",
    "accident_vehicle": "drivers_accident_ins",
    "business_risk": "business_risk_ins",
    "risk_life": "risk_life_ins",
    "invest_life": "invest_life_ins",
}
LIFE_LINES = ("risk_life", "invest_life", "reg_expenses")
NONLIFE_LINES = tuple(line for line in LINES if line not in LIFE_LINES)
# Lines whose count features are 0/1 flags rather than policy counts.
BINARY_FLAG_LINES = ("reg_expenses",)
LINES_WITH_END_DATE = tuple(
    line for line in LINES if line not in ("household_property", "accident_vehicle")
)
LINES_WITH_RECENCY = ("travel", "mtpl", "household_property")

PAYMENTS_PER_YEAR = {"yearly": 1, "biyearly": 2, "quarterly": 4, "monthly": 12}
REGIONS = {"west": "west", "central": "middle", "east": "east", "capital": "capital"}

ACTIVE_CONDITION = "active = 1"
RUNNING_CONDITION = "active = 1 AND days_to_end > 0"

# Derived columns that features need beyond the fact schema, keyed by detail table.
DERIVED_DETAILS = {
    "claims": ["IF(plnenie_pu > 0, 1, 0) AS paid"],
    "reminders": ["IF(sum_owed > 0, 1, 0) AS owes"],
    "trips": [
        "greatest(travel_ins_manual_labor, travel_ins_nonmanual_labor) AS work_cover"
    ],
}


def summed(
    name: str, value: str, where: str = EVERY_ROW, data_type: str = COUNT
) -> Feature:
    """Define a feature as the sum of ``value``, or 0 if no rows match."""
    return Feature(name, data_type, "coalesce({0}, 0)", (Measure(SUM, value, where),))


def highest(
    name: str, value: str, where: str = EVERY_ROW, data_type: str = INT
) -> Feature:
    """Define a feature as the maximum of ``value``, or 0 if no rows match."""
    return Feature(name, data_type, "coalesce({0}, 0)", (Measure(MAX, value, where),))


def distinct_count(name: str, column: str) -> Feature:
    """Define a feature as the distinct count of a column in the staged contracts."""
    return Feature(name, COUNT, "coalesce({0}, 0)", (Measure(DISTINCT, column),))


def ratio(name: str, numerator: str, denominator: str) -> Feature:
    """Define a feature as the ratio of two sums, or 0 if the denominator is 0."""
    formula = "coalesce(try_divide(double({0}), double({1})), 0)"
    return Feature(
        name, "double", formula, (Measure(SUM, numerator), Measure(SUM, denominator))
    )


def fewest_days(name: str, days: str, cap: int, where: str = EVERY_ROW) -> Feature:
    """Define a feature as the capped minimum of ``days``, or ``cap`` if no rows match."""
    return Feature(name, INT, f"least({{0}}, {cap})", (Measure(MIN, days, where),))


def capped_max_days(name: str, days: str, cap: int) -> Feature:
    """Define a feature as the capped maximum of ``days`` if all values are positive, otherwise ``cap``."""
    return Feature(
        name,
        INT,
        f"least({{0}}, {cap})",
        (Measure(MAX, f"IF({days} > 0, {days}, {cap})"),),
    )


def portfolio(period: Period) -> list[Feature]:
    """Define held and cancelled policy counts, and start, end, cancellation and payout recency."""
    cap = period.cap
    return [
        highest("i_active_ins", "active"),
        summed("c_active_ins", "active"),
        fewest_days("recency_start_ins", "days_from_start", cap),
        capped_max_days("day_end_ins", "days_to_end", cap),
        capped_max_days("recency_end_ins", "-days_to_end", cap),
        fewest_days(
            "recency_canceled_ins", "days_from_canceled", cap, "days_from_canceled >= 0"
        ),
        fewest_days("recency_payout_ins", "days_from_payout", cap),
        distinct_count("c_total_ins", "cont_acct"),
        summed("c_canceled_total_ins", "i_canceled"),
        highest("i_canceled_ins", "i_canceled"),
        distinct_count("c_prod_ins", "prod_src_val"),
    ]


def line_counts(period: Period) -> list[Feature]:
    """Define counts of running, closed and newly opened policies per product line."""
    conditions = {
        "c": RUNNING_CONDITION,
        "c_closed": "active = 0",
        "c_opened": f"days_from_start > 0 AND days_from_start < {period.month_days}",
    }
    return [
        summed("c_leasing_ins", "leasing", RUNNING_CONDITION),
        *(
            (highest if line in BINARY_FLAG_LINES else summed)(
                f"{prefix}_{line}_ins", flag, condition, COUNT
            )
            for prefix, condition in conditions.items()
            for line, flag in LINES.items()
        ),
    ]


def premiums(period: Period) -> list[Feature]:
    """Define premium, capital and payment frequency features for active policies."""

    def sum_premium(name: str, condition: str) -> Feature:
        return summed(
            name, "payment_year", f"{ACTIVE_CONDITION} AND {condition}", TOTAL
        )

    return [
        sum_premium("sum_payment_year_ins", EVERY_ROW),
        sum_premium("sum_payment_year_life_ins", "i_nonlife_ins = 0"),
        sum_premium("sum_payment_year_nonlife_ins", "i_nonlife_ins = 1"),
        summed("c_payment_year_ins", "num_payment_year", ACTIVE_CONDITION),
        *(
            sum_premium(f"payment_{line}_ins", f"{flag} = 1")
            for line, flag in LINES.items()
        ),
        summed("sum_capital_value_ins", "capital_value", ACTIVE_CONDITION, TOTAL),
        *(
            summed(
                f"c_{frequency}_payment_ins", "active", f"num_payment_year = {payments}"
            )
            for frequency, payments in PAYMENTS_PER_YEAR.items()
        ),
    ]


def line_timing(period: Period) -> list[Feature]:
    """Define days until the next policy end and since the latest policy start, per product line."""
    not_ended = f"{ACTIVE_CONDITION} AND days_to_end >= 0"
    return [
        *(
            fewest_days(
                f"d_end_{line}_ins",
                "days_to_end",
                period.cap,
                f"{not_ended} AND {LINES[line]} = 1",
            )
            for line in LINES_WITH_END_DATE
        ),
        *(
            fewest_days(
                f"recency_{line}_ins",
                "days_from_start",
                period.cap,
                f"{LINES[line]} = 1",
            )
            for line in LINES_WITH_RECENCY
        ),
    ]


def properties(period: Period) -> list[Feature]:
    """Define insured property counts by region and type, floor areas and additional cover flags."""
    area_columns = {
        "area_household": "household_area",
        "area_house": "house_area",
        "area": "built_area",
    }
    return [
        *(
            summed(
                f"c_household_property_{region}_ins", f"household_property_ins_{flag}"
            )
            for region, flag in REGIONS.items()
        ),
        *(
            make_feature(f"{prefix}_{name}_ins", column, data_type=TOTAL)
            for name, column in area_columns.items()
            for prefix, make_feature in (("sum", summed), ("max", highest))
        ),
        *(
            summed(
                f"c_domos_type_{n}_ins",
                f"household_property_ins_type{n}",
                ACTIVE_CONDITION,
            )
            for n in range(4)
        ),
        highest("i_pool_ins", "flg_pool"),
        highest("i_liability_ins", "flg_liability"),
    ]


def claims_arrears(period: Period) -> list[Feature]:
    """Define features for the month's claims, payouts, reminders and arrears."""
    return [
        summed("c_claim_ins_m", "hlasenie_pu"),
        summed("c_event_ins_m", "vznik_pu"),
        summed("c_claim_denied_ins_m", "nelikvidna_pu"),
        highest("i_reminder_ins_m", "reminder"),
        summed("c_payout_ins_m", "paid"),
        summed("sum_payout_ins_m", "plnenie_pu", data_type=TOTAL),
        *(
            summed(f"c_{event_type}_event_ins_m", f"i_{event_type}_event_ins")
            for event_type in ("vehicle", "household_property", "life")
        ),
        summed("sum_owed_ins_m", "sum_owed", ACTIVE_CONDITION, TOTAL),
        highest("i_owed_ins_m", "owes", ACTIVE_CONDITION),
    ]


def travel(period: Period) -> list[Feature]:
    """Define traveller count, trip duration and travel cover features."""
    insured_count_columns = {
        "person": "num_insured",
        "senior": "num_insured_senior",
        "child": "num_insured_children",
        "small_child": "num_insured_small_children",
        "teen": "num_insured_teen_children",
    }
    # A trip that started before the month counts only if more of it falls within the month than before it.
    mostly_in_month = f"days_from_start - duration_travel_ins < {period.month_days}"
    return [
        *(
            highest(f"max_c_{age_band}_ins", column, data_type=COUNT)
            for age_band, column in insured_count_columns.items()
        ),
        ratio("avg_c_person_ins", "num_insured", "1"),
        ratio(
            "avg_luggage_travel_ins",
            "travel_ins_luggage_amt",
            "travel_ins + card_travel_ins",
        ),
        summed("sum_duration_travel_ins", "duration_travel_ins", mostly_in_month),
        summed("c_europe_travel_ins", "travel_ins_europe", ACTIVE_CONDITION),
        summed("c_tourist_travel_ins", "travel_ins_tourist"),
        highest("i_risksport_travel_ins", "travel_ins_risksport"),
        highest("i_work_travel_ins", "work_cover", ACTIVE_CONDITION),
        highest("i_family_travel_ins", "travel_ins_family"),
        highest("i_exclusive_travel_ins", "travel_ins_exclusive"),
    ]


FEATURE_GROUPS = (
    portfolio,
    line_counts,
    premiums,
    line_timing,
    properties,
    claims_arrears,
    travel,
)


def current_features(period: Period) -> dict[str, Feature]:
    """Return all current-month feature definitions, keyed by name."""
    return {
        feature.name: feature for group in FEATURE_GROUPS for feature in group(period)
    }
