"""Named queries for the fact table and each of its intermediate datasets.

The three fact queries write all 79 columns to ``target`` (or to a scratch table) and return the
summary columns of the written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from covermart.operators.copies import COPIES, explode_copies, explode_copies_locally
from covermart.period import DEFAULT_PERIOD, Period
from covermart.plans.contracts.reconciliation import reconcile_contracts
from covermart.plans.contracts.staging import stage_core_contracts, stage_contracts
from covermart.plans.contracts.versions import products_as_of
from covermart.plans.facts import cards, details, events, policies
from covermart.plans.facts.layout import SUMMARY_COLUMNS
from covermart.plans.facts.lines import with_product_lines
from covermart.sources.catalog import Sources
from covermart.sources.scratch import store


def contract_lines(
    spark: SparkSession, tables: str | Sources, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the insurance lines that each contract's product belongs to."""
    sources = Sources.of(spark, tables)
    return with_product_lines(
        products_as_of(sources, period.as_of).drop(COPIES).distinct(), sources
    )


def policy_terms(
    spark: SparkSession, tables: str | Sources, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return day counts, recent cancellation, payment frequency and trip days for each started policy."""
    reconciled = reconcile_contracts(Sources.of(spark, tables), period)
    return explode_copies(policies.derive_terms(reconciled, period))


def travel_details(spark: SparkSession, tables: str | Sources) -> DataFrame:
    """Return the distinct variants of each travel policy, with territory, risk and tier flags."""
    return details.build_travel_flags(
        Sources.of(spark, tables)["travel_detail"].distinct()
    )


def insured_counts(
    spark: SparkSession, tables: str | Sources, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Count the insured travellers on each policy by age band."""
    return details.count_insured(Sources.of(spark, tables), period.as_of.year)


def property_details(spark: SparkSession, tables: str | Sources) -> DataFrame:
    """Return the type and region of each insured property."""
    return explode_copies_locally(
        details.build_property_flags(Sources.of(spark, tables))
    )


def property_areas(spark: SparkSession, tables: str | Sources) -> DataFrame:
    """Return each property policy's area in square metres, pivoted by area type."""
    return details.pivot_areas_by_type(Sources.of(spark, tables))


def recent_reminders(
    spark: SparkSession, tables: str | Sources, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the payment reminders printed in the last month."""
    return events.get_monthly_reminders(Sources.of(spark, tables), period)


def recent_claims(
    spark: SparkSession, tables: str | Sources, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the claims that occurred and were reviewed in the last month, by outcome and type."""
    return events.get_monthly_claims(Sources.of(spark, tables), period)


def card_services(
    spark: SparkSession, tables: str | Sources, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return each payment card's insurance services, with the overall date range of each service."""
    return cards.get_service_intervals(Sources.of(spark, tables), period.as_of)


def card_tier_prices(
    spark: SparkSession, tables: str | Sources, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Infer the price of each card cover tier from the card policies sold in the month."""
    return cards.infer_tier_prices(
        stage_contracts(Sources.of(spark, tables), period), period
    )


def card_facts(
    spark: SparkSession,
    tables: str | Sources,
    period: Period = DEFAULT_PERIOD,
    target: str | None = None,
) -> DataFrame:
    """Build priced fact rows for the travel cover on payment cards."""
    sources = Sources.of(spark, tables)
    facts = cards.build_card_facts(sources, stage_contracts(sources, period), period)
    return store(facts, "card_facts", target).select(SUMMARY_COLUMNS)


def policy_facts(
    spark: SparkSession,
    tables: str | Sources,
    period: Period = DEFAULT_PERIOD,
    target: str | None = None,
) -> DataFrame:
    """Build fact rows for started policies, with line, travel, property, claim and reminder details."""
    sources = Sources.of(spark, tables)
    facts = policies.build_policy_facts(
        sources, stage_contracts(sources, period), period
    )
    return store(facts, "policy_facts", target).select(SUMMARY_COLUMNS)


def contract_facts(
    spark: SparkSession,
    tables: str | Sources,
    period: Period = DEFAULT_PERIOD,
    target: str | None = None,
) -> DataFrame:
    """Union card and policy facts into the fact table on which the customer features are defined."""
    sources = Sources.of(spark, tables)
    staged = store(stage_core_contracts(sources, period), "staged")
    card_cover_facts = cards.build_card_facts(sources, staged, period)
    facts = card_cover_facts.unionByName(
        policies.build_policy_facts(sources, staged, period)
    )
    return store(facts, "contract_facts", target).select(SUMMARY_COLUMNS)
