"""Named reports on the insurance portfolio."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from covermart.period import DEFAULT_PERIOD, Period, month_span
from covermart.plans.portfolio import holdings, timeline
from covermart.sources.catalog import Sources


def customer_active_portfolio(
    spark: SparkSession, tables: str | Sources, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return each customer's distinct active policy count, premium and days since the latest start."""
    return holdings.summarize_active_portfolios(Sources.of(spark, tables), period)


def expiring_policies(
    spark: SparkSession, tables: str | Sources, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return active policies ending within 60 days, with recent reminders and claims, for renewal offers."""
    return holdings.find_policies_due_for_renewal(Sources.of(spark, tables), period)


def loss_ratio_by_product(
    spark: SparkSession, tables: str | Sources, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return trailing 12-month claim payouts over annual premium for each product's active policies."""
    return holdings.compute_loss_ratios(Sources.of(spark, tables), period)


def regional_exposure(spark: SparkSession, tables: str | Sources) -> DataFrame:
    """Return property policy counts, floor area and claim payouts by region."""
    return holdings.compute_exposure_by_region(Sources.of(spark, tables))


def portfolio_by_month(
    spark: SparkSession, tables: str | Sources, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return in-force contract counts and premium by product as of each of the last 12 month ends."""
    months = month_span(period.month(-11), period.month_id)
    return timeline.summarize_in_force_by_month(Sources.of(spark, tables), months)


def contract_changes(
    spark: SparkSession, tables: str | Sources, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return staged contracts that were added, removed, or changed status or premium since the prior month."""
    return timeline.diff_holdings(Sources.of(spark, tables), period.shifted(-1), period)


def claims_at_occurrence(
    spark: SparkSession, tables: str | Sources, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the policy's in-term status and premium as of each claim's occurrence date."""
    return timeline.get_cover_on_claim_dates(Sources.of(spark, tables), period)
