"""Fills missing cancellation dates from the insurer's feeds, by priority, and derives the active flag.

For a contract number, each combination of one row per feed yields a *resolution*: the first non-null
date in feed priority order. A feed with no rows for the number counts as one row with a null date.
Combinations are counted rather than materialized, so duplicate feed rows add only the cost of reading them.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr

from covermart.functions.dates import parse_compact_date
from covermart.operators.copies import COPIES, join_counted
from covermart.operators.joins import Join, spread_join
from covermart.operators.partitions import KeyDistribution
from covermart.period import Period
from covermart.plans.contracts.staging import stage_contracts
from covermart.rules import CANCELLATION_FEEDS as FEEDS
from covermart.sources.catalog import Sources

# Staged columns that pass through reconciliation unchanged.
CORE_COLUMNS = (
    "insert_dt",
    "customerid",
    "cont_id",
    "cont_acct",
    "prod_src_val",
    "dt_negotiated_ins",
    "dt_start_ins",
    "dt_end_ins",
    "payment_value",
    "insurance_premium",
    "capital_value",
)


def get_cancellation_reports(sources: Sources) -> DataFrame:
    """Return ``src_name``, ``cpz`` and the nullable ``reported`` date of feed rows with a contract number."""
    feed_rows = sources.stack(FEEDS, ["cpz", "dat_storna"]).filter("cpz IS NOT NULL")
    return feed_rows.select(
        "src_name", "cpz", parse_compact_date("dat_storna").alias("reported")
    )


def resolve_cancellations(
    reports: DataFrame, census: KeyDistribution | None = None
) -> DataFrame:
    """Return the resolved ``reported`` dates per ``cont_acct``, with their multiplicity in ``copies``.

    A row's date counts once per combination of null-date rows from higher-priority feeds and any rows
    from lower-priority feeds. Contract numbers with just one resolution and no date are omitted, as they
    affect no contract. To avoid recounting, pass as ``census`` a ``cpz`` distribution covering the reports.
    """
    return (census or KeyDistribution.of(reports, ["cpz"])).aggregate(
        reports, _verdicts
    )


def _verdicts(reports: DataFrame) -> DataFrame:
    # Pre-aggregate by contract number and date, so distinct dates bound the window size even for hot keys.
    counts_by_date = reports.groupBy("cpz", "reported").agg(
        *(expr(f"count_if(src_name = '{feed}') AS {feed}") for feed in FEEDS)
    )
    totals = counts_by_date.selectExpr(
        "*",
        *(
            f"greatest(sum({feed}) OVER (PARTITION BY cpz), 1) AS {feed}_rows"
            for feed in FEEDS
        ),
        *(
            f"sum(IF(reported IS NULL, 0, {feed})) OVER (PARTITION BY cpz) AS {feed}_dated"
            for feed in FEEDS
        ),
    )
    undated_counts = [f"({feed}_rows - {feed}_dated)" for feed in FEEDS]
    row_counts = [f"{feed}_rows" for feed in FEEDS]
    resolution_counts = [
        " * ".join([*undated_counts[:rank], feed, *row_counts[rank + 1 :]])
        for rank, feed in enumerate(FEEDS)
    ]
    resolutions = totals.selectExpr(
        "cpz AS cont_acct",
        "reported",
        f"IF(reported IS NULL, {' * '.join(undated_counts)}, {' + '.join(resolution_counts)}) AS {COPIES}",
        f"greatest({', '.join(row_counts)}) > 1 AS several",
    )
    return resolutions.filter(
        f"{COPIES} > 0 AND (several OR reported IS NOT NULL)"
    ).drop("several")


def resolution_count_exprs(condition: str = "true") -> tuple[Column, Column]:
    """Return aggregates that count all resolutions and dated resolutions in a contract number's reports."""
    row_counts = [
        f"greatest(count_if({condition} AND src_name = '{feed}'), 1)" for feed in FEEDS
    ]
    dated_counts = [
        f"count_if({condition} AND src_name = '{feed}' AND reported IS NOT NULL)"
        for feed in FEEDS
    ]
    total_count = " * ".join(row_counts)
    undated_count = " * ".join(
        f"({row_count} - {dated_count})"
        for row_count, dated_count in zip(row_counts, dated_counts)
    )
    return expr(total_count), expr(f"{total_count} - {undated_count}")


def active_flag(day: date) -> Column:
    """Return a staged contract's active flag, or 0 if it has ended or been cancelled in the warehouse.

    The feeds do not affect this flag, so an active contract can still have a cancellation date from a feed.
    """
    is_ongoing = f"dt_end_ins >= DATE'{day}' AND (dt_canceled_ins IS NULL OR dt_canceled_ins > DATE'{day}')"
    return expr(f"IF({is_ongoing}, active, 0)")


def reconcile_cancellations(
    staged: DataFrame, reports: DataFrame, day: date
) -> DataFrame:
    """Return staged contracts once per resolution, with ``copies``. Warehouse dates take precedence."""
    return apply_resolved_cancellations(staged, resolve_cancellations(reports), day)


def apply_resolved_cancellations(
    staged: DataFrame, resolutions: DataFrame, day: date, join: Join = spread_join
) -> DataFrame:
    """Reconcile like ``reconcile_cancellations``, using precomputed ``resolve_cancellations`` output."""
    return join_counted(staged, resolutions, "cont_acct", "left", join).select(
        *CORE_COLUMNS,
        active_flag(day).alias("active"),
        coalesce("dt_canceled_ins", "reported").alias("dt_canceled_ins"),
        COPIES,
    )


def reconcile_contracts(sources: Sources, period: Period) -> DataFrame:
    """Stage the contracts and reconcile them with the cancellation feeds."""
    return reconcile_cancellations(
        stage_contracts(sources, period),
        get_cancellation_reports(sources),
        period.as_of,
    )
