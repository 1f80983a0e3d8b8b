"""Compute current-month features from their definitions, one row per customer."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from covermart.operators.aggregates import (
    DISTINCT,
    SUM,
    Feature,
    Star,
    aggregate,
    name_measures,
)
from covermart.operators.copies import COPIES, collapse
from covermart.operators.partitions import (
    KeyDistribution,
    repartition_by_size,
    join_size,
)
from covermart.operators.reshape import union_all
from covermart.period import Period
from covermart.plans.facts import details, policies
from covermart.plans.facts.cards import get_card_covers, price_covers
from covermart.plans.features.definitions import DERIVED_DETAILS
from covermart.sources.catalog import Sources

PREMIUM_COLUMN = "payment_year"
# Feature rows are wide, so each policy counts as this many rows when sizing tasks.
POLICY_WEIGHT = 3


def get_monthly_customers(sources: Sources, period: Period) -> DataFrame:
    """Return the month's distinct customers, with each customer's source row count in ``copies``."""
    return collapse(
        sources["customer_base"]
        .filter(f"month_id = {period.month_id}")
        .select("customerid")
    )


def compute_current(
    sources: Sources,
    staged: DataFrame,
    period: Period,
    features: Sequence[Feature],
    beside: Sequence[DataFrame] = (),
    verdicts: DataFrame | None = None,
    covers: DataFrame | None = None,
    feeds: policies.FeedKeyStats | None = None,
) -> DataFrame:
    """Return ``customerid`` and ``features`` for every customer in the month, with or without contracts.

    This is equivalent to grouping the fact table by customer, but never builds that table: details are
    aggregated by contract number and policies by customer. If a customer is duplicated in the customer
    base, each of their facts counts once per occurrence.

    DataFrames in ``beside`` must have at most one row per customer, and their columns are passed through.
    They are joined first so that the wide feature rows go through only one join.

    ``staged`` is read several times, so it should be materialized. Its size determines the task count.
    The policy aggregation and the join are co-partitioned by customer, so wide rows are never shuffled.

    Callers may pass materialized, priced card ``covers`` and feed key statistics (``feeds``). Prices are
    inferred from all contracts, so ``covers`` is required if ``staged`` holds only a subset of customers.
    """
    month_cards = sources["card"].filter(f"month_id = {period.month_id}")
    card_owners = (
        month_cards.select("account_owner")
        if covers is None
        else covers.select("customerid")
    )
    key_distribution = KeyDistribution.of(
        staged.select("customerid").union(card_owners), ["customerid"]
    )
    size = join_size(staged.sparkSession, key_distribution.rows * POLICY_WEIGHT)

    aliases = name_measures(features, "current")
    distinct_measures = {
        measure: name
        for measure, name in aliases.items()
        if measure.function == DISTINCT
    }
    other_measures = {
        measure: name
        for measure, name in aliases.items()
        if measure.function != DISTINCT
    }
    card_covers = get_card_covers(sources, period) if covers is None else covers

    join_dfs = list(beside)
    if distinct_measures:
        # Count separately on narrow rows: in the wide aggregate, Spark would expand each row per count.
        columns = ["customerid", *(measure.value for measure in distinct_measures)]
        contracts = union_all(
            df.select(columns)
            for df in (
                policies.filter_started_contracts(staged, period.as_of),
                card_covers,
            )
        )
        join_dfs.append(aggregate(contracts, ["customerid"], distinct_measures))
    if other_measures:
        required_columns = {measure.value for measure in other_measures}
        if covers is None:
            covers = (
                price_covers(card_covers, sources, staged, period)
                if PREMIUM_COLUMN in required_columns
                else card_covers
            )
        star = policies.build_policy_star(sources, staged, period, verdicts, feeds)
        facts = replace(
            star,
            sides=_get_required_details(sources, star, period, required_columns),
            extras=[covers],
        )
        totals = facts.aggregate(
            ["customerid"], other_measures, replace(key_distribution, rows=size)
        )
        join_dfs.append(totals.hint("shuffle_hash"))

    result = repartition_by_size(
        get_monthly_customers(sources, period), size, "customerid"
    )
    for df in join_dfs:
        result = result.join(
            repartition_by_size(df, size, "customerid"), "customerid", "left"
        )
    measure_exprs = {
        m: f"({name} * {COPIES})" if m.function == SUM else name
        for m, name in aliases.items()
    }
    passthrough_columns = [
        name for df in beside for name in df.columns if name != "customerid"
    ]
    return result.selectExpr(
        "customerid",
        *(feature.sql(measure_exprs) for feature in features),
        *passthrough_columns,
    )


def _get_required_details(
    sources: Sources, star: Star, period: Period, required_columns: set[str]
) -> dict[str, DataFrame]:
    """Return the detail tables, pruning those that cannot fan out rows and supply no required column."""
    unique_key_details = {
        "insured": details.count_insured(sources, period.as_of.year),
        "areas": details.sum_areas_by_group(sources),
    }
    detail_dfs = {
        name: policies.rename_feed_key(df)
        for name, df in unique_key_details.items()
        if required_columns & set(df.columns)
    }
    for name, df in star.sides.items():
        detail_dfs[name] = df.selectExpr("*", *DERIVED_DETAILS.get(name, []))
    return detail_dfs
