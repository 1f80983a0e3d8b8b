"""Source data quality audits: row counts, invalid rows, unknown labels, skewed keys and late claims."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    element_at,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
)

from covermart import rules
from covermart.functions.arithmetic import total
from covermart.functions.dates import parse_compact_date, has_valid_interval, month_key
from covermart.operators.copies import COPIES, collapse
from covermart.operators.intervals import interval_coverage, merge_intervals
from covermart.operators.partitions import KeyDistribution
from covermart.operators.reshape import totals_by_label, union_all
from covermart.plans.facts.events import with_claim_dates
from covermart.sources.catalog import Sources
from covermart.sources.schemas import (
    COMPACT_DATE_COLUMNS,
    SCHEMAS,
    SOURCES_BY_TABLE,
    source_columns,
)

# Labels recognized by the business rules, keyed by (source, column).
KNOWN_LABELS = {
    ("claim", "typ_pu_popis"): list(chain(*rules.CLAIM_TYPE_FLAGS.values())),
    ("property_area", "popis"): list(rules.AREA_LABELS.values()),
    ("travel_detail", "risk_type"): list(chain(*rules.RISK_FLAGS.values())),
    ("travel_detail", "variant"): list(chain(*rules.VARIANT_FLAGS.values())),
}

# Join key of each large table.
JOIN_KEYS = {
    "contract_version": "cont_id",
    "party_version": "party_id",
    "claim": "cpz",
    "reminder": "cpz",
    "policy_person": "cpz",
}
# Minimum share of a table's rows to report a key. With KEYS_TRACKED keys, sketch error is under 0.1% of rows.
HEAVY_HITTER_SHARE = 0.0075
KEYS_TRACKED = 5_000
SKETCH_MERGE_GROUPS = 512

EVENT_FEEDS = (*rules.CANCELLATION_FEEDS, "claim", "reminder")
# 2^15 HyperLogLog buckets give a standard error of 0.6%.
HLL_PRECISION = 15


def load_report(sources: Sources) -> DataFrame:
    """Count total rows, duplicates, and rows with invalid intervals or malformed dates per source.

    Duplicates are rare, so map-side deduplication would hold a task's entire input split in memory.
    Each table is therefore counted first, then deduplicated in partitions sized from that count.
    """
    sources.validate()

    def deduplicate_and_flag(source_names: Sequence[str]) -> DataFrame:
        columns = source_columns(source_names)
        bad_interval = bad_date = lit(False)
        if versioned_sources := [
            name for name in source_names if SCHEMAS[name].versioned
        ]:
            bad_interval = col("src_name").isin(
                versioned_sources
            ) & ~has_valid_interval().eqNullSafe(True)
        for column in sorted(columns.keys() & COMPACT_DATE_COLUMNS):
            bad_date |= col(column).isNotNull() & parse_compact_date(column).isNull()
        stacked = sources.stack(source_names, list(columns))
        deduped = KeyDistribution.of(stacked, list(columns)).aggregate(
            stacked, collapse
        )
        return deduped.select(
            "src_name",
            COPIES,
            bad_interval.alias("never_valid"),
            bad_date.alias("malformed"),
        )

    return totals_by_label(
        union_all(map(deduplicate_and_flag, SOURCES_BY_TABLE.values())),
        "src_name",
        SCHEMAS,
        row_count=col(COPIES),
        repeated_rows=col(COPIES) - 1,
        bad_intervals=when(col("never_valid"), col(COPIES)),
        bad_dates=when(col("malformed"), col(COPIES)),
    )


def unknown_labels(sources: Sources) -> DataFrame:
    """Return row counts for labels that match no rule and therefore set no flag."""
    unmatched = union_all(
        sources[source]
        .filter(~col(field).isin(labels))
        .select(lit(field), field)
        .toDF("field", "label")
        for (source, field), labels in KNOWN_LABELS.items()
    )
    return unmatched.groupBy("field", "label").agg(count("*").alias("row_count"))


def find_invalid_versions(sources: Sources) -> DataFrame:
    """Find contract version histories whose validity intervals overlap or have gaps."""
    source_names = [
        name for name in SOURCES_BY_TABLE["contract_version"] if SCHEMAS[name].versioned
    ]
    versions = sources.stack(source_names, ["cont_id", "meas_cd", "start_dt", "end_dt"])
    # This shuffles and sorts the largest table, so encode the source name as an integer to keep rows small.
    encoded = versions.withColumn(
        "src_name", array_position(lit(source_names), col("src_name")).cast("int")
    )
    coverage = interval_coverage(encoded, ["cont_id", "src_name", "meas_cd"])
    return coverage.filter("overlap_days + gap_days > 0").select(
        element_at(lit(source_names), col("src_name")).alias("src_name"),
        expr("* EXCEPT (src_name)"),
    )


def build_cover_periods(sources: Sources) -> DataFrame:
    """Merge intervals into contiguous cover periods per card and service, with the gap before each."""
    return merge_intervals(
        sources["card_service"].filter("prod_id IS NOT NULL"), ["card_id", "prod_id"]
    )


def summarize_claim_timeliness(sources: Sources) -> DataFrame:
    """Aggregate claims and payouts by occurrence month and outcome: counted by that month's run, or why not."""
    claims = with_claim_dates(sources["claim"])
    outcome = expr("""CASE WHEN reviewed IS NULL THEN 'unreviewed'
                WHEN last_day(reviewed) != last_day(occurred) THEN 'other_month'
                WHEN load_dt > last_day(occurred) THEN 'arrived_late'
                ELSE 'counted' END""")
    return (
        claims.filter("occurred IS NOT NULL")
        .groupBy(month_key("occurred").alias("month_id"), outcome.alias("outcome"))
        .agg(count("*").alias("claims"), total("plnenie").alias("payouts"))
    )


def find_skewed_keys(table: DataFrame, key: str) -> DataFrame:
    """Return ``key_value``, estimated ``key_rows`` and exact ``table_rows`` for a table's skewed keys.

    Each task builds a fixed-size frequent-items sketch, which avoids a shuffle by key. The sketches
    are merged in two stages so that no single task has to read all of them.
    """
    partial_sketches = table.groupBy(
        pmod(spark_partition_id(), lit(SKETCH_MERGE_GROUPS))
    ).agg(
        expr(f"approx_top_k_accumulate({key}, {KEYS_TRACKED}) AS sketch"),
        expr("count(*) AS size"),
    )
    # Spark fails when combining zero sketches. Group by a constant so empty partitions skip the combine.
    merged_sketch = partial_sketches.groupBy(lit("all")).agg(
        expr("approx_top_k_combine(sketch) AS sketch"), expr("sum(size) AS table_rows")
    )
    top_k = int(1 / HEAVY_HITTER_SHARE) + 1
    return (
        merged_sketch.selectExpr(
            f"inline(approx_top_k_estimate(sketch, {top_k}))", "table_rows"
        )
        .filter(f"item IS NOT NULL AND count >= {HEAVY_HITTER_SHARE} * table_rows")
        .selectExpr("string(item) AS key_value", "count AS key_rows", "table_rows")
    )


def estimate_distinct_feed_numbers(sources: Sources) -> DataFrame:
    """Count rows and estimate monthly and cumulative distinct numbers per event feed and load month.

    The cumulative estimate merges the monthly sketches, so the feeds are scanned once. Contract numbers
    are hashed first because the sketch ignores empty strings.
    """
    sketch = hll_sketch_agg(xxhash64("cpz"), HLL_PRECISION)
    monthly_sketches = (
        sources.stack(EVENT_FEEDS, ["cpz", "load_dt"])
        .filter("cpz IS NOT NULL")
        .groupBy("src_name", month_key("load_dt").alias("month_id"))
        .agg(count("*").alias("row_count"), sketch.alias("sketch"))
    )
    cumulative_window = Window.partitionBy("src_name").orderBy("month_id")
    return monthly_sketches.select(
        "src_name",
        "month_id",
        "row_count",
        hll_sketch_estimate("sketch").alias("month_numbers"),
        hll_sketch_estimate(hll_union_agg("sketch").over(cumulative_window)).alias(
            "total_numbers"
        ),
    )
