"""Builds fact rows for policies that have started.

A policy has one fact row per distinct combination of its own attributes and one row from each detail
input. Two different claims therefore produce two fact rows, while two identical claims produce one.
The inputs share only the join key, so deduplicating each input is equivalent to deduplicating the
join result, and no step has to shuffle all 79 columns.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, datediff, lit, when

from covermart import rules
from covermart.functions.arithmetic import (
    greatest_strict,
    least_strict,
    rounded_quotient,
)
from covermart.functions.flags import flag
from covermart.operators.aggregates import Star
from covermart.operators.copies import COPIES
from covermart.operators.joins import Join, JoinSide, sized_join, spread_join, star_join
from covermart.operators.partitions import KeyDistribution
from covermart.period import Period
from covermart.plans.contracts.reconciliation import (
    apply_resolved_cancellations,
    get_cancellation_reports,
    resolve_cancellations,
)
from covermart.plans.facts import details, events
from covermart.plans.facts.layout import conform_to_fact_schema, fact_defaults
from covermart.plans.facts.lines import with_product_lines
from covermart.sources.catalog import Sources
from covermart.sources.schemas import FEEDS

DETAIL_FEEDS = tuple(
    name for name in FEEDS if name not in (*rules.CANCELLATION_FEEDS, "life_person")
)


def filter_started_contracts(contracts: DataFrame, day: date) -> DataFrame:
    """Return the contracts that were both signed and started before ``day``."""
    return contracts.filter(
        f"dt_negotiated_ins < DATE'{day}' AND dt_start_ins < DATE'{day}'"
    )


def derive_terms(reconciled: DataFrame, period: Period) -> DataFrame:
    """Derive day counts, the cancellation flag and payment frequency for started policies, with ``copies``.

    ``trip_days`` is the trip's overlap with the month, in days. It is negative if the trip ended earlier.
    """
    as_of = lit(period.as_of)
    month_ago = lit(period.month_ago)
    cap = lit(period.cap)
    start = col("dt_start_ins")
    end = col("dt_end_ins")
    canceled = col("dt_canceled_ins")
    is_trip = datediff(end, start) < rules.SEASON_COVER_DAYS
    overlap_days = datediff(least_strict(end, as_of), greatest_strict(start, month_ago))
    return filter_started_contracts(reconciled, period.as_of).select(
        "customerid",
        "cont_id",
        "cont_acct",
        "active",
        "prod_src_val",
        datediff(as_of, "dt_negotiated_ins").alias("days_from_agreement"),
        datediff(as_of, start).alias("days_from_start"),
        least_strict(datediff(end, as_of), cap).alias("days_to_end"),
        coalesce(datediff(as_of, canceled), cap).alias("days_from_canceled"),
        flag((canceled > month_ago) & (canceled <= as_of) & (canceled < end)).alias(
            "i_canceled"
        ),
        col("insurance_premium").alias("payment_year"),
        rounded_quotient("insurance_premium", "payment_value").alias(
            "num_payment_year"
        ),
        "capital_value",
        when(is_trip, overlap_days).otherwise(0).alias("trip_days"),
        COPIES,
    )


def build_policy_variants(
    sources: Sources,
    staged: DataFrame,
    period: Period,
    join: Join = spread_join,
    resolutions: DataFrame | None = None,
) -> DataFrame:
    """Return the distinct combinations of terms and product line for each started policy.

    Cancellation ``resolutions`` do not depend on the period, so callers can compute them once and reuse them.
    """
    if resolutions is None:
        resolutions = resolve_cancellations(get_cancellation_reports(sources))
    terms = derive_terms(
        apply_resolved_cancellations(staged, resolutions, period.as_of, join), period
    )
    return (
        with_product_lines(terms.drop("cont_id", COPIES), sources)
        .selectExpr(
            "* EXCEPT (trip_days)", "travel_ins * trip_days AS duration_travel_ins"
        )
        .distinct()
    )


def rename_feed_key(feed_rows: DataFrame) -> DataFrame:
    """Rename the feed join key ``cpz`` to the warehouse's ``cont_acct``."""
    return feed_rows.withColumnRenamed("cpz", "cont_acct")


def get_fanout_details(sources: Sources, period: Period) -> dict[str, DataFrame]:
    """Return the deduplicated detail inputs that can have multiple rows per contract number."""
    return {
        name: df.distinct() for name, df in _get_detail_rows(sources, period).items()
    }


def _get_detail_rows(sources: Sources, period: Period) -> dict[str, DataFrame]:
    details_by_type = {
        "trips": details.build_travel_flags(sources["travel_detail"]),
        "properties": details.build_property_flags(sources).drop(COPIES),
        "reminders": events.get_monthly_reminders(sources, period).drop("printed"),
        "claims": events.get_monthly_claims(sources, period).drop(
            "occurred", "reviewed"
        ),
    }
    return {name: rename_feed_key(df) for name, df in details_by_type.items()}


@dataclass(frozen=True)
class FeedKeyStats:
    """Contract number distributions of cancellation ``reports`` and ``details``, reusable for any subset."""

    reports: KeyDistribution
    details: KeyDistribution

    @classmethod
    def of(cls, sources: Sources) -> FeedKeyStats:
        """Eagerly compute the key distributions of the feeds."""
        return cls(
            KeyDistribution.of(get_cancellation_reports(sources), ["cpz"]),
            _count_detail_keys(sources),
        )


def _count_detail_keys(sources: Sources) -> KeyDistribution:
    return KeyDistribution.of(
        rename_feed_key(sources.stack(DETAIL_FEEDS, ["cpz"])), ["cont_acct"]
    )


def build_policy_star(
    sources: Sources,
    staged: DataFrame,
    period: Period,
    resolutions: DataFrame | None = None,
    feed_stats: FeedKeyStats | None = None,
) -> Star:
    """Build a ``Star`` of started policies and one-to-many details, to aggregate in tasks sized by row count.

    ``staged`` is read more than once, so it should be materialized. Feed key distributions are computed
    unless ``feed_stats`` is provided.
    """
    if feed_stats and resolutions is None:
        resolutions = resolve_cancellations(
            get_cancellation_reports(sources), feed_stats.reports
        )
    join = sized_join(KeyDistribution.of(staged, ["cont_acct"]))
    return Star(
        build_policy_variants(sources, staged, period, join, resolutions),
        _get_detail_rows(sources, period),
        "cont_acct",
        fact_defaults(period),
        distinct_sides=True,
        census=feed_stats.details if feed_stats else _count_detail_keys(sources),
        join=join,
    )


def build_policy_facts(
    sources: Sources, staged: DataFrame, period: Period
) -> DataFrame:
    """Build all fact rows for started policies, conformed to the fact schema."""
    aggregated_details = [
        details.count_insured(sources, period.as_of.year),
        details.pivot_areas_by_type(sources),
    ]
    join_sides = [
        JoinSide(rename_feed_key(df), "left", unique=True) for df in aggregated_details
    ]
    join_sides += [
        JoinSide(df, "left") for df in get_fanout_details(sources, period).values()
    ]
    variants = build_policy_variants(sources, staged, period)
    return conform_to_fact_schema(
        star_join(variants, "cont_acct", join_sides, distinct_inputs=True), period
    )
