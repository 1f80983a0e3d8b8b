"""Entity resolution: clusters parties that represent the same person or company."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from covermart.operators.graph import connected_components
from covermart.operators.joins import spread_join
from covermart.operators.reshape import union_all
from covermart.plans.contracts.holders import get_customer_relations
from covermart.plans.identity.links import get_active_persons
from covermart.sources.catalog import Sources
from covermart.sources.scratch import ScratchSpace


def cluster_parties(sources: Sources, as_of: date, scratch: ScratchSpace) -> DataFrame:
    """Return each party with its cluster ID (the cluster's minimum party ID) and cluster size.

    Clusters are the connected components formed by customer relations and shared national IDs.
    """
    parties = sources["party"].select("party_id")
    components = connected_components(
        _build_party_edges(sources, parties, as_of), scratch
    )
    members = scratch.store(components.withColumnRenamed("node", "party_id"), "members")
    clusters = members.groupBy("component").agg(
        F.min("party_id").alias("cluster_id"), count("*").alias("cluster_size")
    )
    return parties.join(
        spread_join(members, clusters, "component"), "party_id", "left"
    ).selectExpr(
        "party_id",
        "coalesce(cluster_id, party_id) AS cluster_id",
        "coalesce(cluster_size, 1) AS cluster_size",
    )


def _build_party_edges(sources: Sources, parties: DataFrame, as_of: date) -> DataFrame:
    """Build the edge list between known parties.

    Parties that share a national ID link to the group's minimum party ID rather than pairwise.
    """

    def filter_known_parties(df: DataFrame, column: str) -> DataFrame:
        return spread_join(df, parties.toDF(column), column, "left_semi")

    relations = filter_known_parties(
        filter_known_parties(get_customer_relations(sources, as_of), "party_id"),
        "customerid",
    )
    persons = filter_known_parties(
        get_active_persons(sources, as_of).filter("party_indiv_rc IS NOT NULL"),
        "party_id",
    )
    min_party_ids = persons.groupBy("party_indiv_rc").agg(
        F.min("party_id").alias("first_holder")
    )
    national_id_edges = spread_join(persons, min_party_ids, "party_indiv_rc")
    return union_all(
        [
            relations.selectExpr("party_id AS a", "customerid AS b"),
            national_id_edges.selectExpr("party_id AS a", "first_holder AS b"),
        ]
    )
