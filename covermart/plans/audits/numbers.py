"""Audits of contract numbers as join keys: formats, feed match rates, orphans and collisions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, lit

from covermart.operators.ranking import distinct_sample
from covermart.operators.reshape import totals_by_label, union_all
from covermart.plans.contracts.holders import get_warehouse_numbers
from covermart.sources.catalog import Sources
from covermart.sources.schemas import FEEDS

SAMPLE_SIZE = 20


def _all_contract_numbers(sources: Sources) -> DataFrame:
    dfs = (sources.stack(["contract"], ["cont_acct"]), sources.stack(FEEDS, ["cpz"]))
    return union_all(df.toDF("src_name", "contract_number") for df in dfs)


def sample_contract_numbers(sources: Sources, size: int = SAMPLE_SIZE) -> DataFrame:
    """Sample distinct contract numbers from the warehouse and from each feed."""
    return distinct_sample(
        _all_contract_numbers(sources), "src_name", "contract_number", size
    )


def profile_formats(sources: Sources) -> DataFrame:
    """Count rows, non-null numbers, and numbers with and without a dash in the warehouse and each feed."""
    has_dash = col("dashed")
    return totals_by_label(
        sources.with_dashed(_all_contract_numbers(sources), "contract_number"),
        "src_name",
        ["contract", *FEEDS],
        row_count=lit(1),
        filled=col("contract_number").isNotNull(),
        with_dash=has_dash,
        without_dash=~has_dash,
    )


def _known_contract_numbers(sources: Sources) -> DataFrame:
    return get_warehouse_numbers(sources).selectExpr("normalized AS cpz").distinct()


def _feed_contract_numbers(sources: Sources) -> DataFrame:
    return sources.stack(FEEDS, ["cpz"]).filter("cpz IS NOT NULL")


def match_rates(sources: Sources) -> DataFrame:
    """Count the rows in each feed that match a contract before and after normalization.

    Warehouse numbers are already normalized, so a raw number matches if and only if it is unchanged
    by normalization and its normalized form matches. A single join therefore yields both counts.
    """
    normalized = sources.normalized(
        _feed_contract_numbers(sources).withColumn("raw", col("cpz")), "cpz"
    )
    per_number = normalized.groupBy("src_name", "cpz").agg(
        expr("count(*) AS feed_rows"), expr("count_if(raw = cpz) AS unchanged")
    )
    known_numbers = _known_contract_numbers(sources).withColumn("known", lit(1))
    return totals_by_label(
        per_number.join(known_numbers, "cpz", "left"),
        "src_name",
        FEEDS,
        filled=col("feed_rows"),
        matched_raw=expr("known * unchanged"),
        matched_normalized=expr("known * feed_rows"),
        gain=expr("known * (feed_rows - unchanged)"),
    )


def find_orphan_numbers(sources: Sources) -> DataFrame:
    """Find the contract numbers in each feed that match no warehouse contract, with their row counts."""
    per_number = (
        _feed_contract_numbers(sources)
        .groupBy("src_name", "cpz")
        .agg(count("*").alias("row_count"))
    )
    return per_number.join(_known_contract_numbers(sources), "cpz", "left_anti").select(
        per_number.columns
    )


def collisions(sources: Sources) -> DataFrame:
    """Find normalized numbers shared by two or more distinct raw warehouse numbers."""
    return (
        get_warehouse_numbers(sources)
        .filter("cont_acct IS NOT NULL")
        .groupBy("normalized")
        .agg(
            count_distinct("cont_acct").alias("spellings"),
            count("*").alias("contracts"),
            F.min("cont_id").alias("first_cont_id"),
        )
        .filter("spellings > 1")
    )
