"""Named queries that link persons to bank customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from covermart.operators.copies import explode_copies
from covermart.period import DEFAULT_PERIOD, Period
from covermart.plans.identity import links
from covermart.plans.identity.clusters import cluster_parties
from covermart.sources.catalog import Sources
from covermart.sources.scratch import ScratchSpace, store


def identity_map(
    spark: SparkSession, tables: str | Sources, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Map each national ID to a single bank customer."""
    return links.resolve_customer_by_national_id(
        Sources.of(spark, tables), period.as_of
    )


def identity_conflicts(
    spark: SparkSession, tables: str | Sources, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return national IDs shared by multiple customers, where life cover may be misattributed."""
    return links.find_conflicting_national_ids(Sources.of(spark, tables), period.as_of)


def assured_links(
    spark: SparkSession, tables: str | Sources, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Link life-assured persons to customers by national ID."""
    return links.get_national_id_links(Sources.of(spark, tables), period.as_of)


def company_assured_links(
    spark: SparkSession, tables: str | Sources, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return national ID links for company-paid policies, repeated once per company payer."""
    sources = Sources.of(spark, tables)
    return explode_copies(
        links.get_company_paid_links(
            links.get_national_id_links(sources, period.as_of), sources
        )
    )


def assured_links_direct(
    spark: SparkSession, tables: str | Sources, target: str | None = None
) -> DataFrame:
    """Append the feed's direct customer links to the ``target`` table and return the table."""
    return store(
        links.get_direct_links(Sources.of(spark, tables)), "links", target, "append"
    )


def company_assured_links_direct(
    spark: SparkSession, tables: str | Sources, target: str | None = None
) -> DataFrame:
    """Append direct links for company-paid policies to the ``target`` table and return the table."""
    sources = Sources.of(spark, tables)
    return store(
        explode_copies(
            links.get_company_paid_links(links.get_direct_links(sources), sources)
        ),
        "links",
        target,
        "append",
    )


def assured_link_comparison(
    spark: SparkSession, tables: str | Sources, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Compare the feed's direct customer links with those matched by national ID."""
    return links.compare_links(Sources.of(spark, tables), period.as_of)


def identity_clusters(
    spark: SparkSession, tables: str | Sources, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Cluster parties into persons or companies using customer relations and shared national IDs."""
    return cluster_parties(Sources.of(spark, tables), period.as_of, ScratchSpace(spark))
