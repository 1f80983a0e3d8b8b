"""Named queries for each customer feature group. Each returns one row per customer in the month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from covermart.period import DEFAULT_PERIOD, Period
from covermart.plans.contracts.staging import stage_contracts
from covermart.plans.features import definitions, history, layout
from covermart.plans.features.assembly import (
    build_features,
    build_selected_features,
    build_selected_history_features,
)
from covermart.plans.features.current import get_monthly_customers
from covermart.plans.features.roles import ROLE_EXPRESSIONS, build_life_role_flags
from covermart.sources.catalog import Sources
from covermart.sources.scratch import ScratchSpace, store


def features_portfolio(
    spark: SparkSession, tables: str | Sources, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return held and cancelled policy counts, and start, end, cancellation and payout recency."""
    return build_selected_features(
        Sources.of(spark, tables), period, definitions.portfolio(period)
    )


def features_line_counts(
    spark: SparkSession, tables: str | Sources, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return counts of running, closed and newly opened policies per product line."""
    return build_selected_features(
        Sources.of(spark, tables), period, definitions.line_counts(period)
    )


def features_premiums(
    spark: SparkSession, tables: str | Sources, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return annual premium (total and by line), capital and payment frequencies for active policies."""
    return build_selected_features(
        Sources.of(spark, tables), period, definitions.premiums(period)
    )


def features_line_timing(
    spark: SparkSession, tables: str | Sources, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return days until the next policy end and since the latest policy start, per product line."""
    return build_selected_features(
        Sources.of(spark, tables), period, definitions.line_timing(period)
    )


def features_property(
    spark: SparkSession, tables: str | Sources, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return insured property counts by region and type, floor areas, and pool and liability flags."""
    return build_selected_features(
        Sources.of(spark, tables), period, definitions.properties(period)
    )


def features_claims_arrears(
    spark: SparkSession, tables: str | Sources, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the month's claims, denials, payouts, reminders and premium arrears."""
    return build_selected_features(
        Sources.of(spark, tables), period, definitions.claims_arrears(period)
    )


def features_travel(
    spark: SparkSession, tables: str | Sources, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return traveller counts by age band, luggage cover, trip duration and travel cover types."""
    return build_selected_features(
        Sources.of(spark, tables), period, definitions.travel(period)
    )


def customer_month(
    spark: SparkSession,
    tables: str | Sources,
    period: Period = DEFAULT_PERIOD,
    target: str | None = None,
) -> DataFrame:
    """Write all 113 current-month features to ``target`` and return the summary columns."""
    features_by_name = definitions.current_features(period)
    ordered_features = [features_by_name[name] for name in layout.CURRENT_FEATURES]
    current_df = build_selected_features(
        Sources.of(spark, tables), period, ordered_features
    )
    stored_df = store(
        current_df.selectExpr(f"{period.month_id} AS month_id", "*"),
        "customer_month",
        target,
    )
    return stored_df.select(layout.CURRENT_SUMMARY_COLUMNS)


def features_change(
    spark: SparkSession, tables: str | Sources, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the month-over-month increase in active policies and the quarterly premium change."""
    return build_selected_history_features(
        Sources.of(spark, tables), period, history.change(period)
    )


def features_trailing(
    spark: SparkSession, tables: str | Sources, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return payouts, claims, denials, travel, reminders and arrears for the trailing quarter and year."""
    return build_selected_history_features(
        Sources.of(spark, tables), period, history.trailing(period)
    )


def features_life_mix(
    spark: SparkSession, tables: str | Sources, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return flags for life and non-life cover opened or held in the trailing quarter and year."""
    return build_selected_history_features(
        Sources.of(spark, tables), period, history.life_mix(period)
    )


def features_life_roles(
    spark: SparkSession, tables: str | Sources, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Flag whether each customer is life-assured on an in-force policy, and whether any is company-paid."""
    sources = Sources.of(spark, tables)
    roles = build_life_role_flags(
        sources, stage_contracts(sources, period), period.as_of
    )
    customers = get_monthly_customers(sources, period).join(roles, "customerid", "left")
    return customers.selectExpr("customerid", *ROLE_EXPRESSIONS.values())


def customer_features(
    spark: SparkSession, tables: str | Sources, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return all 141 columns of the month's feature rows without publishing them (dry run)."""
    sources = Sources.of(spark, tables)
    return build_features(
        sources,
        history.deduplicate_history(sources["history"]),
        period,
        ScratchSpace(spark),
    )


def history_rolling_windows(spark: SparkSession, tables: str | Sources) -> DataFrame:
    """Return quarterly and yearly rollups and changes for every customer and month in the history."""
    return history.compute_rolling_features(Sources.of(spark, tables)["history"])
