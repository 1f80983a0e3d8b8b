"""Cancellation feed audits: fill rates, conflicting dates and matches missed due to number formats."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, posexplode

from covermart.functions.flags import flag
from covermart.operators.copies import COPIES, join_counted
from covermart.operators.joins import spread_join
from covermart.operators.ranking import distinct_sample
from covermart.operators.reshape import union_all
from covermart.period import Period
from covermart.plans.audits.numbers import SAMPLE_SIZE
from covermart.plans.contracts.reconciliation import (
    get_cancellation_reports,
    resolve_cancellations,
    resolution_count_exprs,
)
from covermart.rules import CANCELLATION_FEEDS
from covermart.sources.catalog import Sources
from covermart.sources.scratch import store

# Column prefix for each feed in the join key investigation report.
FEED_PREFIXES = dict(
    zip(CANCELLATION_FEEDS, ("motor", "pending", "register"), strict=True)
)


def find_cancel_date_conflicts(reports: DataFrame) -> DataFrame:
    """Find contract numbers with conflicting cancel dates and show whether feed priority resolves them."""
    dated_reports = reports.filter("reported IS NOT NULL")
    per_date = dated_reports.groupBy("cpz", "reported").agg(
        *(F.expr(f"any(src_name = '{feed}') AS {feed}") for feed in CANCELLATION_FEEDS)
    )
    per_number = per_date.groupBy("cpz").agg(
        F.expr("count(*) AS dates"),
        F.expr("min(reported) AS earliest"),
        F.expr("max(reported) AS latest"),
        *(F.expr(f"count_if({feed}) AS {feed}") for feed in CANCELLATION_FEEDS),
    )

    def build_priority_expr(template: str) -> str:
        branches = (
            f"WHEN {feed} > 0 THEN {template.format(feed)}"
            for feed in CANCELLATION_FEEDS
        )
        return f"CASE {' '.join(branches)} END"

    return per_number.filter("dates > 1").selectExpr(
        "cpz",
        f"{' + '.join(f'least({feed}, 1)' for feed in CANCELLATION_FEEDS)} AS feeds",
        "dates",
        "earliest",
        "latest",
        build_priority_expr("'{}'") + " AS winning_feed",
        build_priority_expr("{}") + " AS winning_dates",
    )


def fill_rates(staged: DataFrame, reports: DataFrame) -> DataFrame:
    """Count rows and non-null cancel dates per product before and after reconciliation, with deltas."""
    per_number = (
        reports.groupBy("cpz")
        .agg(*resolution_count_exprs())
        .toDF("cont_acct", "verdicts", "dated")
    )
    rows_after = f"{COPIES} * coalesce(verdicts, 1)"
    filled_by_feeds = f"{COPIES} * coalesce(dated, 0)"
    return (
        spread_join(
            staged, per_number.filter("verdicts > 1 OR dated > 0"), "cont_acct", "left"
        )
        .groupBy("prod_src_val")
        .agg(
            F.expr(f"sum({COPIES}) AS rows_before"),
            F.expr(f"sum(nvl2(dt_canceled_ins, {COPIES}, 0)) AS filled_before"),
            F.expr(f"sum({rows_after}) AS rows_after"),
            F.expr(
                f"sum(nvl2(dt_canceled_ins, {rows_after}, {filled_by_feeds})) AS filled_after"
            ),
        )
        .selectExpr(
            "*",
            "filled_after - filled_before AS gain",
            "rows_after - rows_before AS row_growth",
        )
    )


def matched_only_after_normalizing(
    sources: Sources, staged: DataFrame, period: Period
) -> DataFrame:
    """Return contracts, with ``copies``, that get a cancel date only after normalizing feed numbers."""
    reports = get_cancellation_reports(sources)
    dated_in_raw_feeds = (
        reports.filter("reported IS NOT NULL").selectExpr("cpz AS cont_acct").distinct()
    )
    new_resolutions = (
        resolve_cancellations(sources.normalized(reports, "cpz"))
        .filter("reported IS NOT NULL")
        .join(dated_in_raw_feeds, "cont_acct", "left_anti")
    )
    contracts = staged.select(
        "customerid", "cont_id", "cont_acct", "dt_canceled_ins", COPIES
    )
    candidates = store(
        join_counted(contracts, new_resolutions, "cont_acct", join=spread_join),
        "candidates",
    )
    dated_in_warehouse = (
        candidates.filter("dt_canceled_ins IS NOT NULL").select("cont_acct").distinct()
    )
    return spread_join(candidates, dated_in_warehouse, "cont_acct", "left_anti").select(
        "customerid",
        "cont_id",
        "cont_acct",
        col("reported").alias("dt_canceled_ins"),
        flag(
            f"reported > DATE'{period.month_ago}' AND reported <= DATE'{period.as_of}'"
        ).alias("in_month"),
        COPIES,
    )


def reconcile_contract_numbers(sources: Sources, staged: DataFrame) -> DataFrame:
    """Count staged rows, feed rows, and resolved cancellations (raw and normalized) per ``number``.

    Both scenarios of the join key investigation can be derived from these counts, so it needs only
    one aggregation and never runs the reconciliation itself.
    """
    reports = sources.normalized(
        get_cancellation_reports(sources).withColumn("raw", col("cpz")), "cpz"
    )
    # Explode each report into two rows, keyed by its raw (form 0) and normalized (form 1) number.
    key_variants = posexplode(array("raw", "cpz")).alias("form", "number")
    contracts = staged.selectExpr("cont_acct AS number", "dt_canceled_ins", COPIES)
    combined = union_all(
        [contracts, reports.select("src_name", "reported", key_variants)]
    )
    raw_resolution_count, raw_dated_count = resolution_count_exprs("form = 0")
    normalized_resolution_count, normalized_dated_count = resolution_count_exprs(
        "form = 1"
    )
    feed_row_counts = (
        F.expr(f"count_if(form = 0 AND src_name = '{feed}') AS {prefix}")
        for feed, prefix in FEED_PREFIXES.items()
    )
    key_counts = combined.groupBy("number").agg(
        F.expr(f"coalesce(sum({COPIES}), 0) AS staged"),
        F.expr(f"sum(nvl2(dt_canceled_ins, {COPIES}, 0)) AS filled"),
        *feed_row_counts,
        raw_resolution_count.alias("verdicts"),
        raw_dated_count.alias("dated"),
        normalized_resolution_count.alias("alt_verdicts"),
        normalized_dated_count.alias("alt_dated"),
    )
    return sources.with_dashed(key_counts, "number")


def sample_reconciliation(key_counts: DataFrame, size: int = SAMPLE_SIZE) -> DataFrame:
    """Sample distinct contract numbers from the staged contracts and from each cancellation feed."""
    count_cols = {"staged_contracts": "staged", **FEED_PREFIXES}
    source_exprs = ", ".join(
        f"IF({column} > 0, '{name}', NULL)" for name, column in count_cols.items()
    )
    source_keys = key_counts.selectExpr(
        f"explode(array({source_exprs})) AS src_name", "number AS contract_number"
    )
    return distinct_sample(
        source_keys.filter("src_name IS NOT NULL"), "src_name", "contract_number", size
    )


def summarize_reconciliation(key_counts: DataFrame) -> DataFrame:
    """Summarize in one row how many cancel dates the feeds add, and how many more normalization would."""
    metrics = {}
    for name in ("staged", *FEED_PREFIXES.values()):
        metrics[f"{name}_keys"] = f"nvl2(number, {name}, 0)"
        metrics[f"{name}_dashed"] = f"IF(dashed, {name}, 0)"
    null_count = "(staged - filled)"
    raw_filled = f"(filled * verdicts + {null_count} * dated)"
    normalized_filled = f"(filled * alt_verdicts + {null_count} * alt_dated)"
    metrics |= {
        "staged_filled": "filled",
        "staged_null": null_count,
        "reconciled_filled": raw_filled,
        "reconciled_null": f"{null_count} * (verdicts - dated)",
        "rescued": f"{raw_filled} - filled",
        "alt_filled": normalized_filled,
        "alt_gain": f"{normalized_filled} - {raw_filled}",
        "newly_cancelled": f"IF({raw_filled} = 0, {normalized_filled}, 0)",
    }
    return key_counts.selectExpr(
        *(f"coalesce(sum({expr}), 0) AS {name}" for name, expr in metrics.items())
    )
