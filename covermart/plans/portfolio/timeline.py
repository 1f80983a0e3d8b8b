"""Point-in-time reports that query the versioned warehouse at multiple dates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, get, lit, zeroifnull

from covermart.functions.arithmetic import total
from covermart.functions.dates import parse_compact_date
from covermart.operators.intervals import max_on_days
from covermart.operators.joins import spread_join
from covermart.operators.reshape import union_all
from covermart.period import Period, month_end
from covermart.plans.contracts import versions
from covermart.plans.contracts.holders import (
    get_contract_holders,
    get_insurance_contracts,
)
from covermart.plans.contracts.staging import stage_contracts
from covermart.sources.catalog import Sources
from covermart.sources.scratch import store

# Each month in a report takes one bit of a signed 64-bit bitmask.
MAX_MONTHS = 63


def summarize_in_force_by_month(sources: Sources, months: Sequence[int]) -> DataFrame:
    """Return in-force contract counts and premium by product, as known at each month end.

    Each version is encoded as a bitmask of the month ends it is valid on rather than exploded per
    month. The masks are aggregated per contract, so the warehouse is shuffled once for all months.
    """
    if not 0 < len(months) <= MAX_MONTHS:
        raise ValueError(f"a report covers 1 to {MAX_MONTHS} months, not {len(months)}")
    month_ends = [f"DATE'{month_end(month)}'" for month in sorted(months)]
    validity_conditions = [
        f"start_dt <= {as_of} AND end_dt > {as_of}" for as_of in month_ends
    ]
    in_range = f"start_dt <= {month_ends[-1]} AND end_dt > {month_ends[0]}"

    def build_bitmask(conditions: Sequence[str]) -> str:
        return " | ".join(
            f"IF({condition}, {1 << bit}L, 0L)"
            for bit, condition in enumerate(conditions)
        )

    in_term_intervals = versions.get_in_term_intervals(sources).filter(in_range)
    contract_attributes = union_all(
        [
            get_insurance_contracts(sources).selectExpr("cont_id", "true AS in_scope"),
            in_term_intervals.selectExpr(
                "cont_id", f"{build_bitmask(validity_conditions)} AS in_term"
            ),
            versions.get_warehouse_cancellations(sources),
            versions.get_premium_versions(sources).filter(in_range),
        ]
    )
    cancelled_mask = build_bitmask(
        [f"min(canceled) <= {as_of}" for as_of in month_ends]
    )
    premium_exprs = ", ".join(
        f"max(IF({condition}, annual_premium, NULL))"
        for condition in validity_conditions
    )
    contracts = contract_attributes.groupBy("cont_id").agg(
        expr(
            f"IF(any(in_scope), bit_or(in_term) & ~({cancelled_mask}), 0) AS in_force"
        ),
        expr(f"array({premium_exprs}) AS premiums"),
    )
    products = (
        sources["contract_product"]
        .filter(f"prod_id IS NOT NULL AND {in_range}")
        .groupBy("cont_id", "prod_id")
        .agg(expr(f"bit_or({build_bitmask(validity_conditions)}) AS linked"))
    )
    return (
        products.join(contracts.filter("in_force != 0"), "cont_id")
        .selectExpr(
            "prod_id",
            "in_force & linked AS counted",
            "posexplode(premiums) AS (bit, premium)",
        )
        .filter("getbit(counted, bit) = 1")
        .groupBy(get(lit(sorted(months)), "bit").alias("month_id"), "prod_id")
        .agg(count("*").alias("contracts"), total("premium").alias("annual_premium"))
    )


def diff_holdings(sources: Sources, old: Period, new: Period) -> DataFrame:
    """Return holdings that were added, removed, or changed status or premium between two as-of dates."""
    snapshots = union_all(
        stage_contracts(sources, period).withColumnsRenamed(
            {"active": f"{prefix}_active", "insurance_premium": f"{prefix}_premium"}
        )
        for prefix, period in {"old": old, "new": new}.items()
    )
    comparison_columns = ("old_active", "new_active", "old_premium", "new_premium")
    change_type_expr = """CASE WHEN old_active IS NULL THEN 'added'
                          WHEN new_active IS NULL THEN 'removed'
                          WHEN old_active != new_active THEN 'status'
                          WHEN NOT (old_premium <=> new_premium) THEN 'premium' END"""
    return (
        snapshots.groupBy("cont_id", "customerid")
        .agg(*(F.max(name).alias(name) for name in comparison_columns))
        .selectExpr(
            "cont_id",
            "customerid",
            f"{change_type_expr} AS change_type",
            *comparison_columns,
        )
        .filter("change_type IS NOT NULL")
    )


def get_cover_on_claim_dates(sources: Sources, period: Period) -> DataFrame:
    """Return the point-in-time in-term flag and premium for each policy number and claim date."""
    claims = (
        sources["claim"]
        .select("cpz", parse_compact_date("d_vzniku_pu").alias("occurred"))
        .dropna()
    )
    daily_claims = store(
        claims.groupBy("cpz", "occurred").agg(count("*").alias("claims")), "claim_days"
    )
    policies_with_claims = daily_claims.select("cpz").distinct()
    contract_numbers = get_contract_holders(sources, period.as_of).selectExpr(
        "cont_id", "cont_acct AS cpz"
    )
    contracts = store(
        spread_join(
            contract_numbers, policies_with_claims, "cpz", "left_semi"
        ).distinct(),
        "claimed_contracts",
    )

    # The lookup key is the contract ID if a policy number has one contract, otherwise the policy number.
    # This avoids join fan-out from contracts with many numbers and numbers with many contracts.
    lookup_key = expr(
        "IF(contracts = 1, concat('c', first_contract), concat('n', cpz)) AS unit"
    )
    contract_counts = contracts.groupBy("cpz").agg(
        count("*").alias("contracts"), F.min("cont_id").alias("first_contract")
    )
    contract_keys = (
        spread_join(contracts, contract_counts, "cpz")
        .select("cont_id", lookup_key)
        .distinct()
    )
    keyed_claims = daily_claims.join(contract_counts, "cpz", "left").select(
        *daily_claims.columns, zeroifnull("contracts").alias("contracts"), lookup_key
    )

    in_term_intervals = versions.get_in_term_intervals(sources).selectExpr(
        "*", "1 AS in_term"
    )
    intervals = spread_join(
        union_all([in_term_intervals, versions.get_premium_versions(sources)]),
        contract_keys,
        "cont_id",
    )
    cover = max_on_days(
        keyed_claims, intervals, "unit", "occurred", ["in_term", "annual_premium"]
    )
    return cover.fillna({"in_term": 0}).drop("unit")
