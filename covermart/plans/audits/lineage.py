"""Row lineage audits for the feature pipeline: dropped rows, join fan-out and late-arriving data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, last_day, lit

from covermart import rules
from covermart.functions.dates import parse_compact_date, month_key, month_number
from covermart.operators.aggregates import MAX, SUM, Measure
from covermart.operators.copies import COPIES
from covermart.operators.joins import spread_join
from covermart.operators.partitions import reduce_by
from covermart.operators.reshape import union_all
from covermart.period import Period, month_end
from covermart.plans.contracts import versions
from covermart.plans.contracts.holders import (
    get_contract_holders,
    get_insurance_contracts,
    get_number_owner_versions,
)
from covermart.plans.facts import policies
from covermart.sources.catalog import Sources
from covermart.sources.schemas import AMOUNT, TOTAL


def staging_outcomes(sources: Sources, period: Period) -> DataFrame:
    """Return each insurance contract's staged row count and, if it is zero, the first drop reason.

    Staging takes the Cartesian product of a contract's components, so the row count is the product of
    their counts, minus cancelled rows whose status started or whose terms ended before the horizon.
    """
    as_of = period.as_of
    horizon = f"DATE'{period.horizon}'"
    is_cancelled = f"status = '{rules.CANCELLED_STATUS}'"
    components = union_all(
        [
            get_insurance_contracts(sources).selectExpr("cont_id", "1 AS in_scope"),
            get_contract_holders(sources, as_of).selectExpr(
                "cont_id", f"{COPIES} AS holders"
            ),
            versions.terms_as_of(sources, as_of).selectExpr(
                "cont_id", "1 AS terms", f"int(dt_end_ins < {horizon}) AS old_terms"
            ),
            versions.products_as_of(sources, as_of).selectExpr(
                "cont_id", f"{COPIES} AS products"
            ),
            versions.statuses_as_of(sources, as_of).selectExpr(
                "cont_id",
                f"{COPIES} AS statuses",
                f"IF({is_cancelled} AND status_start < {horizon}, {COPIES}, 0) AS long_cancelled",
                f"IF({is_cancelled} AND status_start >= {horizon}, {COPIES}, 0) AS lately_cancelled",
            ),
            versions.get_warehouse_cancellations(sources).selectExpr(
                "cont_id", "1 AS cancel_dates"
            ),
        ]
    )
    sum_exprs = (
        expr(f"coalesce(sum({name}), 0) AS {name}")
        for name in components.columns
        if name != "cont_id"
    )
    counts = components.groupBy("cont_id").agg(*sum_exprs)
    retained_count = (
        "terms * (statuses - long_cancelled) - old_terms * lately_cancelled"
    )
    outcome = """CASE WHEN holders = 0 THEN 'no_holder'
                      WHEN terms = 0 THEN 'no_terms'
                      WHEN products = 0 THEN 'no_product'
                      WHEN statuses = 0 THEN 'no_status'
                      WHEN staged_rows = 0 THEN 'too_old'
                      ELSE 'staged' END"""
    return (
        counts.filter("in_scope > 0")
        .selectExpr(
            "*",
            f"holders * products * greatest(cancel_dates, 1) * ({retained_count}) AS staged_rows",
        )
        .selectExpr("cont_id", f"{outcome} AS outcome", "staged_rows")
    )


def find_duplicated_policies(
    sources: Sources, staged: DataFrame, period: Period
) -> DataFrame:
    """Find each customer's policies with multiple fact rows, and the premium overstated as a result."""
    facts = policies.build_policy_star(
        sources, staged.filter("cont_acct IS NOT NULL"), period
    )
    premium = "coalesce(payment_year, 0)"
    measures = {
        Measure(SUM, "1"): "fact_rows",
        Measure(SUM, "active"): "active_rows",
        Measure(SUM, premium, "active = 1"): "counted",
        Measure(MAX, premium, "active = 1"): "once",
    }
    return (
        facts.aggregate(["customerid", "cont_acct"], measures)
        .filter("fact_rows > 1")
        .selectExpr(
            "* EXCEPT (counted, once)",
            f"CAST(coalesce(counted, 0) AS {TOTAL}) AS premium_counted",
            f"CAST(coalesce(once, 0) AS {AMOUNT}) AS premium_once",
            f"CAST(coalesce(counted - once, 0) AS {TOTAL}) AS overstated",
        )
    )


def months_through(sources: Sources, last_month: int) -> list[int]:
    """Return all stored months before ``last_month``, plus that month. Invalid month IDs are skipped."""
    stored_months = (
        sources["history"]
        .select("month_id")
        .filter(month_number("month_id").isNotNull())
    )
    earlier_months = stored_months.filter(col("month_id") < last_month).distinct()
    return [*sorted(row.month_id for row in earlier_months.collect()), last_month]


def late_arrivals(sources: Sources, months: Sequence[int]) -> DataFrame:
    """Count, per customer and month, the feed rows in scope for that month's run but loaded after month end.

    In scope are the month's claims and reminders, plus cancellation rows with any date or none, because
    reconciliation reads them all. Rows are attributed to the contract number's holders at month end.

    A cancellation row is late for every month before it was loaded, so it is exploded by month only
    after the join to its holders, and is shuffled only for months in which its number had a holder.
    """
    month_ends = sorted(set(map(month_end, months)))
    month_ends_array = array(*map(lit, month_ends))

    def filter_late_events(
        df: DataFrame, date_col: str, *same_month_cols: str
    ) -> DataFrame:
        df = df.withColumn("own_end", last_day(parse_compact_date(date_col)))
        for column in same_month_cols:
            df = df.filter(last_day(parse_compact_date(column)) == col("own_end"))
        return df.filter(col("own_end").isin(month_ends)).filter("load_dt > own_end")

    cancellations = sources.stack(rules.CANCELLATION_FEEDS, ["cpz", "load_dt"])
    late_cancellations = cancellations.selectExpr("*", "date(NULL) AS own_end").filter(
        f"load_dt > DATE'{month_ends[0]}'"
    )
    events_by_metric = {
        "late_claims": filter_late_events(
            sources["claim"], "d_vzniku_pu", "d_revidacie"
        ),
        "late_reminders": filter_late_events(sources["reminder"], "d_tlac_upom"),
        "late_cancellations": late_cancellations,
    }
    events = union_all(
        df.selectExpr(
            "cpz",
            "own_end",
            "last_day(load_dt) AS arrival_end",
            "load_dt",
            f"1L AS {metric}",
        )
        for metric, df in events_by_metric.items()
    )
    agg_exprs = [
        expr(f"coalesce(sum({metric}), 0) AS {metric}") for metric in events_by_metric
    ]
    agg_exprs.append(F.max("load_dt").alias("load_dt"))

    def aggregate_by_arrival_month(df: DataFrame) -> DataFrame:
        return df.groupBy("cpz", "own_end", "arrival_end").agg(*agg_exprs)

    per_number = reduce_by(events, ["cpz"], aggregate_by_arrival_month)
    return (
        spread_join(
            per_number,
            get_number_owner_versions(sources, month_ends[0], month_ends[-1]),
            "cpz",
        )
        .filter("start_dt < load_dt")
        .withColumn("as_of", explode(month_ends_array))
        .filter("as_of = coalesce(own_end, as_of) AND as_of < load_dt")
        .filter("start_dt <= as_of AND as_of < end_dt")
        # Deduplicate so that a customer's overlapping ownership versions do not double-count rows.
        .select("customerid", "as_of", *per_number.columns)
        .distinct()
        .groupBy("customerid", month_key("as_of").alias("month_id"))
        .agg(*agg_exprs)
        .withColumnRenamed("load_dt", "last_loaded")
    )
