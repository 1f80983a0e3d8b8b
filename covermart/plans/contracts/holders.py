"""Maps each insurance contract to its holders and to the contract number used in the feeds."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from covermart import rules
from covermart.functions.dates import day_bitmask_sql, has_valid_interval, valid_on
from covermart.operators.copies import COPIES, collapse, join_counted
from covermart.operators.joins import JoinSide, spread_join, star_join
from covermart.sources.catalog import Sources
from covermart.sources.scratch import ScratchSpace


def get_customer_relations(sources: Sources, *days: date) -> DataFrame:
    """Return ``customerid`` and ``party_id`` for each party-to-customer relation valid on any of ``days``."""
    return (
        sources["party_relation"]
        .filter(valid_on(*days))
        .filter(f"party_rltd_rsn_cd = {rules.CUSTOMER_RELATION}")
        .selectExpr(
            "party_id AS customerid",
            "child_party_id AS party_id",
            *day_bitmask_sql("relation", days),
        )
    )


def get_insurer_parties(sources: Sources, *days: date) -> DataFrame:
    """Return the insurer's parties, with one row per valid relation to a bank customer."""
    parties = sources["party"].filter(f"src_syst_cd = {rules.INSURER_SYSTEM}")
    relations = get_customer_relations(sources, *days)
    return spread_join(relations, parties, "party_id").selectExpr(
        *relations.columns, "party_src_val", "party_subtp_cd AS typ"
    )


def get_insurance_contracts(sources: Sources) -> DataFrame:
    """Return ``cont_id`` and ``cont_acct`` for the insurer's policies and single-account contracts."""
    is_single_account = f"cont_type_cd = {rules.ACCOUNT_TYPE} AND cont_single_acct_in = '{rules.SINGLE_ACCOUNT}'"
    return (
        sources["contract"]
        .filter(f"src_syst_cd = {rules.INSURER_SYSTEM}")
        .filter(f"cont_type_cd = {rules.POLICY_TYPE} OR ({is_single_account})")
        .select("cont_id", "cont_acct")
    )


def get_warehouse_numbers(sources: Sources) -> DataFrame:
    """Return each contract's number, both as stored and ``normalized`` to the feed format."""
    numbers = sources["contract"].selectExpr(
        "cont_id", "cont_acct", "cont_acct AS normalized"
    )
    return sources.normalized(numbers, "normalized")


def get_child_contract_numbers(sources: Sources) -> DataFrame:
    """Return the distinct contract numbers of each parent contract's direct children."""
    relations = (
        sources["contract_relation"]
        .filter(
            f"etl_src_syst_cd = {rules.INSURER_SYSTEM} AND cont_rltd_rsn_cd = {rules.NUMBER_RELATION}"
        )
        .select("cont_id", "child_cont_id")
    )
    children = (
        sources["contract"]
        .filter(f"src_syst_cd = {rules.INSURER_SYSTEM}")
        .selectExpr("cont_id AS child_cont_id", "cont_acct")
    )
    return (
        spread_join(relations, children, "child_cont_id")
        .select("cont_id", "cont_acct")
        .distinct()
    )


def get_customer_holdings(sources: Sources, *days: date) -> DataFrame:
    """Return ``cont_id``, ``customerid``, party subtype and ``copies`` for the holders of all contracts."""
    holdings = (
        sources["party_contract"]
        .filter(valid_on(*days))
        .filter(f"party_role_cd = {rules.HOLDER_ROLE}")
        .selectExpr("party_id", "cont_id", *day_bitmask_sql("holding", days))
    )
    customers = collapse(get_insurer_parties(sources, *days).drop("party_src_val"))
    return join_counted(holdings, customers, "party_id", join=spread_join).drop(
        "party_id"
    )


def join_holders(
    sources: Sources,
    days: Sequence[date],
    parts: Sequence[JoinSide] = (),
    scratch: ScratchSpace | None = None,
) -> DataFrame:
    """Return insurance contract holders on ``days``, with ``copies``, joined to ``parts`` on ``cont_id``.

    A contract uses its children's numbers and falls back to its own; both are normalized. The join
    keys can be skewed: one party can hold a large share of all contracts (the bank does), and a group
    policy can have any number of holders and children.
    """
    return _join_contract_numbers(
        sources, get_customer_holdings(sources, *days), parts, scratch
    )


def _join_contract_numbers(
    sources: Sources,
    holdings: DataFrame,
    parts: Sequence[JoinSide] = (),
    scratch: ScratchSpace | None = None,
) -> DataFrame:
    join_sides = [
        JoinSide(get_insurance_contracts(sources), unique=True),
        JoinSide(
            get_child_contract_numbers(sources).withColumnRenamed(
                "cont_acct", "child_acct"
            ),
            "left",
        ),
        *parts,
    ]
    joined = star_join(holdings, "cont_id", join_sides, scratch)
    with_numbers = joined.withColumn("cont_acct", coalesce("child_acct", "cont_acct"))
    return sources.normalized(with_numbers, "cont_acct")


def get_contract_holders(sources: Sources, day: date) -> DataFrame:
    """Return customer, contract, normalized number, party subtype and ``copies`` per holder on ``day``."""
    return join_holders(sources, [day]).select(
        "customerid", "cont_id", "cont_acct", "typ", COPIES
    )


def get_number_owners(sources: Sources, day: date) -> DataFrame:
    """Return the distinct ``cpz`` and ``customerid`` pairs that map feed rows to customers."""
    holders = get_contract_holders(sources, day).filter("cont_acct IS NOT NULL")
    return holders.selectExpr("cont_acct AS cpz", "customerid").distinct()


def get_number_owner_versions(
    sources: Sources, start_date: date, end_date: date
) -> DataFrame:
    """Return ``get_number_owners`` for an inclusive date range, as validity intervals that may overlap."""

    def read_versions_in_range(source_name: str) -> DataFrame:
        return sources[source_name].filter(
            f"start_dt <= DATE'{end_date}' AND end_dt > DATE'{start_date}'"
        )

    relations = (
        read_versions_in_range("party_relation")
        .filter(f"party_rltd_rsn_cd = {rules.CUSTOMER_RELATION}")
        .select("party_id", "child_party_id", "start_dt", "end_dt")
        .toDF("customerid", "party_id", "since", "until")
    )
    holdings = (
        read_versions_in_range("party_contract")
        .filter(f"party_role_cd = {rules.HOLDER_ROLE}")
        .select("party_id", "cont_id", "start_dt", "end_dt")
    )
    parties = (
        sources["party"]
        .filter(f"src_syst_cd = {rules.INSURER_SYSTEM}")
        .select("party_id")
    )
    customers = spread_join(relations.distinct(), parties, "party_id", "left_semi")
    intersections = spread_join(holdings.distinct(), customers, "party_id").selectExpr(
        "cont_id",
        "customerid",
        "greatest(start_dt, since) AS start_dt",
        "least(end_dt, until) AS end_dt",
    )
    holders = _join_contract_numbers(
        sources, intersections.filter(has_valid_interval())
    ).filter("cont_acct IS NOT NULL")
    return holders.selectExpr(
        "cont_acct AS cpz", "customerid", "start_dt", "end_dt"
    ).distinct()
