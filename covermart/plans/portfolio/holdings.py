"""Reports on policies held on the as-of date. Each report deduplicates policies before counting them."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    explode_outer,
    expr,
    zeroifnull,
)

from covermart.functions.arithmetic import ratio_or_zero, total
from covermart.functions.dates import compact_date_between
from covermart.operators.joins import spread_join
from covermart.operators.reshape import union_all
from covermart.period import Period, add_months_eom
from covermart.plans.contracts.reconciliation import reconcile_contracts, active_flag
from covermart.plans.contracts.staging import stage_contracts
from covermart.plans.facts.details import join_property_regions
from covermart.plans.facts.events import get_monthly_claims, get_monthly_reminders
from covermart.plans.facts.policies import filter_started_contracts
from covermart.plans.features.current import get_monthly_customers
from covermart.sources.catalog import Sources

RENEWAL_NOTICE_DAYS = 60


def summarize_active_portfolios(sources: Sources, period: Period) -> DataFrame:
    """Return active contract count, premium and days since the latest start per customer in the month."""
    as_of = period.as_of
    contracts = (
        filter_started_contracts(stage_contracts(sources, period), as_of)
        .groupBy("customerid", "cont_id")
        .agg(
            F.max(active_flag(as_of)).alias("active"),
            F.max("insurance_premium").alias("premium"),
            F.max("dt_start_ins").alias("start"),
        )
    )
    customer_totals = contracts.groupBy("customerid").agg(
        F.sum("active").alias("contracts"),
        total(expr("IF(active = 1, premium, NULL)")).alias("premium"),
        F.max("start").alias("start"),
    )
    return (
        get_monthly_customers(sources, period)
        .join(customer_totals, "customerid", "left")
        .selectExpr(
            "customerid",
            "coalesce(contracts, 0) AS active_contracts",
            "coalesce(premium, 0) AS annual_premium",
            f"least(datediff(DATE'{as_of}', start), {period.cap}) AS days_since_start",
        )
    )


def find_policies_due_for_renewal(
    sources: Sources, period: Period, notice_days: int = RENEWAL_NOTICE_DAYS
) -> DataFrame:
    """Return uncancelled policies ending within ``notice_days``, with the month's reminder and claim counts."""
    as_of_literal = f"DATE'{period.as_of}'"
    expiring_policies = (
        reconcile_contracts(sources, period)
        .filter(
            f"active = 1 AND cont_acct IS NOT NULL AND dt_canceled_ins IS NULL AND dt_start_ins < {as_of_literal}"
        )
        .filter(
            f"dt_end_ins BETWEEN {as_of_literal} AND date_add({as_of_literal}, {notice_days})"
        )
        .groupBy("customerid", "cont_acct")
        .agg(
            F.min("dt_end_ins").alias("first_end"),
            F.max("insurance_premium").alias("annual_premium"),
        )
    )
    events = union_all(
        [
            get_monthly_reminders(sources, period).selectExpr(
                "cpz AS cont_acct", "false AS is_claim"
            ),
            get_monthly_claims(sources, period).selectExpr(
                "cpz AS cont_acct", "true AS is_claim"
            ),
        ]
    )
    event_counts = events.groupBy("cont_acct").agg(
        expr("count_if(NOT is_claim) AS reminders"),
        expr("count_if(is_claim) AS claims"),
    )
    return spread_join(expiring_policies, event_counts, "cont_acct", "left").selectExpr(
        "customerid",
        "cont_acct",
        f"datediff(first_end, {as_of_literal}) AS days_to_end",
        "annual_premium",
        "coalesce(reminders, 0) AS reminders",
        "coalesce(claims, 0) AS claims",
    )


def _aggregate_claims_by_number(claims: DataFrame) -> DataFrame:
    return claims.groupBy("cpz").agg(
        count("*").alias("claims"), F.sum("plnenie").alias("payouts")
    )


def compute_loss_ratios(sources: Sources, period: Period) -> DataFrame:
    """Compute trailing 12-month claim payouts over annual premium for each product's active policies."""
    as_of = period.as_of
    policies = (
        stage_contracts(sources, period)
        .filter(active_flag(as_of) == 1)
        .filter("prod_src_val IS NOT NULL AND cont_acct IS NOT NULL")
        .groupBy("prod_src_val", col("cont_acct").alias("cpz"))
        .agg(F.max("insurance_premium").alias("premium"))
    )
    lookback_start = add_months_eom(as_of, -12) + timedelta(days=1)
    claims = _aggregate_claims_by_number(
        sources["claim"].filter(
            compact_date_between("d_vzniku_pu", lookback_start, as_of)
        )
    )
    return (
        policies.join(claims, "cpz", "left")
        .groupBy("prod_src_val")
        .agg(
            count("*").alias("policies"),
            zeroifnull(F.sum("claims")).alias("claims"),
            total("premium").alias("annual_premium"),
            total("payouts").alias("payouts"),
        )
        .withColumn("loss_ratio", ratio_or_zero(col("payouts"), col("annual_premium")))
    )


def compute_exposure_by_region(sources: Sources) -> DataFrame:
    """Aggregate property policies, policies with a pool, floor area, claims and payouts by region.

    A policy counts in every region where it has a property, or under a null region if none is known.
    """
    # The size of collect_set is bounded by the region lookup table, however many rows a policy has.
    policies = (
        join_property_regions(sources)
        .filter("cpz IS NOT NULL")
        .groupBy("cpz")
        .agg(
            collect_set("region").alias("regions"),
            expr("any(flg_pool = 1) AS has_pool"),
        )
    )
    areas = sources["property_area"].groupBy("cpz").agg(F.sum("m2").alias("m2"))
    return (
        policies.join(areas, "cpz", "left")
        .join(_aggregate_claims_by_number(sources["claim"]), "cpz", "left")
        .withColumn("region", explode_outer("regions"))
        .groupBy("region")
        .agg(
            count("*").alias("policies"),
            count_if("has_pool").alias("with_pool"),
            total("m2").alias("total_m2"),
            zeroifnull(F.sum("claims")).alias("claims"),
            total("payouts").alias("payouts"),
        )
    )
