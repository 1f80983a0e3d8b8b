"""Named audit queries for the sources, contract number join keys and stored features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from covermart.operators.copies import explode_copies
from covermart.operators.reshape import union_all
from covermart.period import DEFAULT_PERIOD, Period, month_span
from covermart.plans.audits import cancellations, drift, lineage, numbers, quality
from covermart.plans.contracts.reconciliation import get_cancellation_reports
from covermart.plans.contracts.staging import stage_core_contracts, stage_contracts
from covermart.sources.catalog import Sources
from covermart.sources.scratch import store, write_run_partition


def source_load_report(spark: SparkSession, tables: str | Sources) -> DataFrame:
    """Report row counts and data quality issues for all 33 sources. Fails if a table or column is missing."""
    return quality.load_report(Sources.of(spark, tables))


def unmatched_labels(spark: SparkSession, tables: str | Sources) -> DataFrame:
    """Find feed labels that match no rule: misspellings and new values that would count as 0."""
    return quality.unknown_labels(Sources.of(spark, tables))


def version_interval_audit(spark: SparkSession, tables: str | Sources) -> DataFrame:
    """Find contracts with version overlaps or gaps, where an as-of lookup returns multiple rows or none."""
    return quality.find_invalid_versions(Sources.of(spark, tables))


def card_cover_periods(spark: SparkSession, tables: str | Sources) -> DataFrame:
    """Return contiguous cover periods per card, with the gaps that an overall date range would hide."""
    return quality.build_cover_periods(Sources.of(spark, tables))


def uncounted_claims(spark: SparkSession, tables: str | Sources) -> DataFrame:
    """Summarize the claims counted by each monthly run and those reviewed or loaded too late for it."""
    return quality.summarize_claim_timeliness(Sources.of(spark, tables))


def heavy_join_keys(spark: SparkSession, tables: str | Sources) -> DataFrame:
    """Find contract IDs, party IDs and contract numbers that make up about 1% or more of a large table."""
    sources = Sources.of(spark, tables)
    return union_all(
        quality.find_skewed_keys(sources.table(table), key).selectExpr(
            f"'{table}' AS table_name", "*"
        )
        for table, key in quality.JOIN_KEYS.items()
    )


def approx_distinct_numbers(spark: SparkSession, tables: str | Sources) -> DataFrame:
    """Estimate monthly and cumulative counts of distinct contract numbers in each event feed."""
    return quality.estimate_distinct_feed_numbers(Sources.of(spark, tables))


def key_sample(spark: SparkSession, tables: str | Sources) -> DataFrame:
    """Sample up to 20 contract numbers from the warehouse and from each feed to compare formats manually."""
    return numbers.sample_contract_numbers(Sources.of(spark, tables))


def key_format_profile(spark: SparkSession, tables: str | Sources) -> DataFrame:
    """Count non-null contract numbers, and those containing a dash, in the warehouse and in each feed."""
    return numbers.profile_formats(Sources.of(spark, tables))


def normalization_impact(spark: SparkSession, tables: str | Sources) -> DataFrame:
    """Count the rows in each feed that match a contract on raw versus normalized contract numbers."""
    return numbers.match_rates(Sources.of(spark, tables))


def orphan_feed_numbers(spark: SparkSession, tables: str | Sources) -> DataFrame:
    """Find feed numbers that match no contract, meaning their rows cannot be joined to a customer."""
    return numbers.find_orphan_numbers(Sources.of(spark, tables))


def number_collisions(spark: SparkSession, tables: str | Sources) -> DataFrame:
    """Find distinct warehouse numbers that collide after normalization and so match the same feed rows."""
    return numbers.collisions(Sources.of(spark, tables))


def cancellation_conflicts(spark: SparkSession, tables: str | Sources) -> DataFrame:
    """Find contract numbers with conflicting dates in the cancellation feeds."""
    return cancellations.find_cancel_date_conflicts(
        get_cancellation_reports(Sources.of(spark, tables))
    )


def fill_rate_report(
    spark: SparkSession, tables: str | Sources, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Report, per product, the cancel dates filled by the feeds and the rows added by feed duplicates."""
    sources = Sources.of(spark, tables)
    return cancellations.fill_rates(
        stage_contracts(sources, period), get_cancellation_reports(sources)
    )


def newly_cancelled_contracts(
    spark: SparkSession, tables: str | Sources, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Find contracts that would get a cancel date only if the feeds' contract numbers were normalized."""
    sources = Sources.of(spark, tables)
    return explode_copies(
        cancellations.matched_only_after_normalizing(
            sources, stage_contracts(sources, period), period
        )
    )


def join_key_investigation(
    spark: SparkSession,
    tables: str | Sources,
    period: Period = DEFAULT_PERIOD,
    target: str | None = None,
) -> DataFrame:
    """Return a one-row summary of cancellation feed matches missed due to contract number formats.

    Also appends sample numbers from the staged contracts and each feed to ``target`` as a new ``run``.
    """
    sources = Sources.of(spark, tables)
    key_counts = store(
        cancellations.reconcile_contract_numbers(
            sources, stage_contracts(sources, period)
        ),
        "ledger",
    )
    write_run_partition(
        cancellations.sample_reconciliation(key_counts), "key_samples", target
    )
    return cancellations.summarize_reconciliation(key_counts)


def staging_drop_reasons(
    spark: SparkSession, tables: str | Sources, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Report whether each insurance contract is staged and, if not, why it is dropped."""
    return lineage.staging_outcomes(Sources.of(spark, tables), period)


def fact_fanout_audit(
    spark: SparkSession, tables: str | Sources, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Find policies that fan out in joins to claims, reminders or details, and the overstated premium."""
    sources = Sources.of(spark, tables)
    return lineage.find_duplicated_policies(
        sources, store(stage_core_contracts(sources, period), "staged"), period
    )


def stale_customer_months(
    spark: SparkSession,
    tables: str | Sources,
    first_month: int | None = None,
    last_month: int = DEFAULT_PERIOD.month_id,
) -> DataFrame:
    """Find customer-months whose month-end run missed late-arriving feed rows and may need restating.

    If ``first_month`` is omitted, covers ``last_month`` and every stored month before it.
    """
    sources = Sources.of(spark, tables)
    if first_month is None:
        return lineage.late_arrivals(
            sources, lineage.months_through(sources, last_month)
        )
    return lineage.late_arrivals(sources, month_span(first_month, last_month))


def history_feature_profile(spark: SparkSession, tables: str | Sources) -> DataFrame:
    """Profile the fill rate, range and mean of each stored feature by month."""
    return drift.profile_features(Sources.of(spark, tables)["history"])


def approx_premium_quantiles(spark: SparkSession, tables: str | Sources) -> DataFrame:
    """Estimate quantiles of annual premium per paying customer for each stored month."""
    return drift.premium_quantiles(Sources.of(spark, tables)["history"])
