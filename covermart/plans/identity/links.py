"""Links national IDs and the insurer's person records to bank customers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from covermart import rules
from covermart.functions.dates import valid_on
from covermart.operators.copies import collapse
from covermart.operators.joins import spread_join
from covermart.operators.ranking import best_per_key
from covermart.operators.reshape import union_all
from covermart.plans.contracts.holders import get_customer_relations
from covermart.sources.catalog import Sources


def get_active_persons(sources: Sources, as_of: date) -> DataFrame:
    """Return the party ID, national ID and version start of person rows valid and not closed on ``as_of``."""
    return (
        sources["person"]
        .filter(valid_on(as_of))
        .filter(f"party_indiv_close_dt > DATE'{as_of}'")
        .select("party_id", "party_indiv_rc", "start_dt")
    )


def _rank_parties(sources: Sources, as_of: date) -> DataFrame:
    """Return the parties for each national ID with an ascending sort key, ``standing``.

    Parties rank by lowest source system code, then by most recent person row.
    """
    person_parties = sources["party"].filter(f"party_subtp_cd = {rules.PERSON_SUBTYPE}")
    return spread_join(
        get_active_persons(sources, as_of), person_parties, "party_id"
    ).selectExpr(
        "party_indiv_rc",
        "party_id",
        "struct(src_syst_cd, -unix_date(start_dt)) AS standing",
    )


def resolve_customer_by_national_id(sources: Sources, as_of: date) -> DataFrame:
    """Resolve each national ID to the minimum customer ID among its top-ranked parties."""
    relations = get_customer_relations(sources, as_of)
    min_customer_ids = relations.groupBy("party_id").agg(
        F.min("customerid").alias("customerid")
    )
    candidates = spread_join(
        _rank_parties(sources, as_of), min_customer_ids, "party_id"
    )
    best_matches = best_per_key(
        candidates, ["party_indiv_rc"], [col("standing")], ["customerid"]
    )
    return best_matches.select("customerid", "party_indiv_rc")


def find_conflicting_national_ids(sources: Sources, as_of: date) -> DataFrame:
    """Return national IDs that map to multiple customers, with the count and the selected customer.

    All of a party's customers count, so one party with two customers is also a conflict. ``arbitrary``
    is 1 when several customers share the top rank and the lowest customer ID breaks the tie.
    """
    ranked_parties = (
        _rank_parties(sources, as_of)
        .filter("party_indiv_rc IS NOT NULL")
        .groupBy("party_indiv_rc", "party_id")
        .agg(F.min("standing").alias("standing"))
    )
    candidates = (
        spread_join(
            ranked_parties,
            get_customer_relations(sources, as_of).distinct(),
            "party_id",
        )
        .groupBy("party_indiv_rc", "customerid")
        .agg(F.min("standing").alias("standing"))
    )
    min_top_ranked_id = "min_by(customerid, struct(standing, customerid))"
    max_top_ranked_id = "min_by(customerid, struct(standing, ~customerid))"
    national_id_stats = candidates.groupBy("party_indiv_rc").agg(
        expr("count(*) AS customers"),
        expr(f"{min_top_ranked_id} AS customerid"),
        expr(f"int({min_top_ranked_id} != {max_top_ranked_id}) AS arbitrary"),
    )
    return national_id_stats.filter("customers > 1")


def _get_assured_persons(sources: Sources) -> DataFrame:
    return sources["life_person"].filter(col("person_type") == rules.ASSURED_ROLE)


def get_direct_links(sources: Sources) -> DataFrame:
    """Return ``cpz`` and ``customerid`` for life-assured persons whose feed row has a customer ID."""
    return (
        _get_assured_persons(sources)
        .filter("customerid IS NOT NULL")
        .select("cpz", "customerid")
    )


def get_national_id_links(sources: Sources, as_of: date) -> DataFrame:
    """Return ``cpz`` and ``customerid`` for life-assured persons matched to a customer by national ID."""
    assured_persons = _get_assured_persons(sources).selectExpr(
        "cpz", "ni_number AS party_indiv_rc"
    )
    customers = resolve_customer_by_national_id(sources, as_of)
    return spread_join(assured_persons, customers, "party_indiv_rc").select(
        "cpz", "customerid"
    )


def get_company_payers(sources: Sources) -> DataFrame:
    """Return the ``cpz`` of each feed row that lists a company as the payer of a life policy."""
    is_company_payer = (col("person_type") == rules.PAYER_ROLE) & (
        col("sex") == rules.COMPANY_SEX
    )
    return sources["life_person"].filter(is_company_payer).select("cpz")


def get_company_paid_links(links: DataFrame, sources: Sources) -> DataFrame:
    """Filter links to company-paid policies and add ``copies``, the number of company payer rows."""
    return spread_join(links, collapse(get_company_payers(sources)), "cpz")


def compare_links(sources: Sources, as_of: date) -> DataFrame:
    """Count direct and national ID links per policy number and customer, and classify their agreement."""
    links = union_all(
        [
            get_direct_links(sources).withColumn("stated", lit(True)),
            get_national_id_links(sources, as_of).withColumn("stated", lit(False)),
        ]
    )
    agreement_expr = """CASE WHEN matched_rows = 0 THEN 'direct_only'
                        WHEN direct_rows = 0 THEN 'matched_only'
                        ELSE 'both' END"""
    return (
        links.filter("cpz IS NOT NULL")
        .groupBy("cpz", "customerid")
        .agg(
            expr("count_if(stated) AS direct_rows"),
            expr("count_if(NOT stated) AS matched_rows"),
        )
        .withColumn("agreement", expr(agreement_expr))
    )
