"""Jobs that write the feature table: history load, monthly run, backfill and restatement."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from covermart.operators.partitions import repartition_by_size
from covermart.operators.reshape import changed_values
from covermart.period import HORIZON_YEARS, Period, month_end, month_span
from covermart.plans.contracts.reconciliation import (
    get_cancellation_reports,
    resolve_cancellations,
)
from covermart.plans.contracts.staging import materialize_core_contracts
from covermart.plans.features import layout
from covermart.plans.features.assembly import (
    SharedFeatureInputs,
    build_features,
    build_feature_rows,
    build_feature_rows_for_customers,
    find_affected_customers,
)
from covermart.plans.features.history import YEAR, deduplicate_history
from covermart.sources.catalog import Sources, conform_to_schema
from covermart.sources.feature_table import FeatureTable
from covermart.sources.schemas import AMOUNT, SCHEMAS, TOTAL
from covermart.sources.scratch import ScratchSpace, write_run_partition

log = logging.getLogger(__name__)

# Ratios and means that differ by no more than this are not reported as restated.
RESTATEMENT_TOLERANCE = 1e-6
# Row count multiplier for partition sizing, because published rows are wide.
PUBLISHED_WEIGHT = 4

# Number of months a backfill stages in one pass over the warehouse.
MONTHS_PER_PASS = 3

# History schema as stored in the feature table, with AMOUNT columns widened to TOTAL.
HISTORY_COLUMNS = {
    name: TOTAL if dtype == AMOUNT else dtype
    for name, dtype in SCHEMAS["history"].columns.items()
}


def load_history(
    sources: Sources, table: FeatureTable, months: Sequence[int] | None = None
) -> list[int]:
    """Publish ``months`` (default: all) from the ``history`` source and return them sorted."""
    history_df = sources["history"]
    if months is None:
        months = [
            row.month_id
            for row in history_df.select("month_id").dropna().distinct().collect()
        ]
    deduped_df = deduplicate_history(
        history_df.filter(col("month_id").isin(list(months))), by_month=True
    )
    table.publish(
        conform_to_schema(deduped_df, HISTORY_COLUMNS, "source history"), months
    )
    return sorted(months)


def earlier_months(sources: Sources, table: FeatureTable, period: Period) -> DataFrame:
    """Read a run's history from the feature table, falling back to the source for unpublished months.

    Raises ``ValueError`` if a month is incomplete in the table and missing from the source, since the
    run would otherwise treat it as a month in which no customer had any contracts.
    """
    required_months = set(range(period.month(1 - YEAR), period.month_id))
    for month in sorted(required_months.intersection(table.unfinished_months())):
        if sources["history"].filter(col("month_id") == month).isEmpty():
            raise ValueError(
                f"month {month} of {table.path} is unfinished; run it before any later month"
            )
        log.warning(
            "month %d of %s is unfinished; the history source stands in",
            month,
            table.path,
        )
    published_months = sorted(required_months.intersection(table.months()))
    fallback_df = deduplicate_history(
        sources["history"].filter(~col("month_id").isin(published_months))
    )
    return (
        fallback_df.unionByName(table.read(published_months, HISTORY_COLUMNS))
        if published_months
        else fallback_df
    )


def run_month(sources: Sources, period: Period, table: FeatureTable) -> None:
    """Build and publish the month of ``period``, overwriting any previous run of that month."""
    sources.validate()
    with ScratchSpace(table.spark) as scratch:
        features_df = build_features(
            sources, earlier_months(sources, table, period), period, scratch
        )
        table.publish(features_df, [period.month_id])
    log.info("published month %d to %s", period.month_id, table.path)


def backfill(
    sources: Sources,
    first_month: int,
    last_month: int,
    table: FeatureTable,
    horizon_years: int = HORIZON_YEARS,
    rebuild: bool = False,
) -> list[int]:
    """Build month-end snapshots in order, each using earlier ones as history. Return the months built.

    Published months are skipped unless ``rebuild`` is set, so rerunning resumes an interrupted backfill.
    The ``history`` source is only used for months before ``first_month``. Cancellation feeds are
    reconciled once for all months, and the warehouse is joined once per batch of months.
    """
    sources = sources.replace(
        history=sources["history"].filter(col("month_id") < first_month)
    )
    completed_months = [] if rebuild else table.months()
    pending_months = [
        month
        for month in month_span(first_month, last_month)
        if month not in completed_months
    ]
    log.info("months to build: %s", pending_months)
    if pending_months:
        sources.validate()
        periods = [
            Period.ending(month_end(month), horizon_years) for month in pending_months
        ]
        with ScratchSpace(table.spark) as scratch:
            cancellations_df = scratch.store(
                resolve_cancellations(get_cancellation_reports(sources)), "verdicts"
            )
            for batch in batched(periods, MONTHS_PER_PASS):
                _run_months(sources, batch, cancellations_df, table)
    return pending_months


def _run_months(
    sources: Sources,
    periods: Sequence[Period],
    cancellations_df: DataFrame,
    table: FeatureTable,
) -> None:
    """Stage ``periods`` in one pass, then build and publish them sequentially."""
    with ScratchSpace(table.spark) as scratch:
        for period, staged in zip(
            periods, materialize_core_contracts(sources, periods, scratch)
        ):
            history_df = earlier_months(sources, table, period)
            shared_inputs = SharedFeatureInputs.around(
                staged, sources, history_df, period, scratch
            )
            table.publish(
                build_feature_rows(sources, shared_inputs, cancellations_df),
                [period.month_id],
            )
            log.info("published month %d to %s", period.month_id, table.path)


def restate_month(
    sources: Sources, period: Period, table: FeatureTable, report: str | None = None
) -> DataFrame:
    """Rebuild a month from all rows received so far, overwrite it, and return the changed values.

    The result has one row per customer and changed feature, with ``old_value`` and ``new_value``. If
    ``report`` is given, the result is also appended there as a new ``run`` partition.

    If the month is unpublished, a baseline is published first from the data available at month end.
    The two versions then differ only by late-arriving feed rows, so only customers holding those rows'
    contract numbers are recomputed. A month loaded from the history source is compared only on the
    features it stores. Later months keep their original history until a backfill rebuilds them.
    """
    sources.validate()
    months = [period.month_id]
    with ScratchSpace(table.spark) as scratch:
        shared_inputs = SharedFeatureInputs.prepare(
            sources, earlier_months(sources, table, period), period, scratch
        )
        if period.month_id in table.months():
            restated_df = scratch.store(
                build_feature_rows(sources, shared_inputs), "restated"
            )
            weighted_count = restated_df.count() * PUBLISHED_WEIGHT
            baseline_df, replacement_df = table.read(months), restated_df
        else:
            shared_inputs = shared_inputs.stored(sources, scratch)
            table.publish(
                build_feature_rows(sources.arrived_by(period.as_of), shared_inputs),
                months,
            )
            customers_df = find_affected_customers(
                sources.late_numbers(period.as_of), shared_inputs, scratch
            )
            restated_df = scratch.store(
                build_feature_rows_for_customers(
                    customers_df, sources, shared_inputs, scratch
                ),
                "restated",
            )
            weighted_count = (
                table.read(months).count() * PUBLISHED_WEIGHT + customers_df.count()
            )
            published_df, affected_df = (
                repartition_by_size(df, weighted_count, "customerid")
                for df in (table.read(months), customers_df)
            )
            baseline_df = published_df.join(
                affected_df.hint("shuffle_hash"), "customerid", "left_semi"
            )
            unaffected_df = published_df.join(
                affected_df.hint("shuffle_hash"), "customerid", "left_anti"
            )
            replacement_df = restated_df.unionByName(unaffected_df)
        feature_cols = [name for name in layout.FEATURES if name in baseline_df.columns]
        changes_df = changed_values(
            baseline_df,
            restated_df,
            "customerid",
            feature_cols,
            RESTATEMENT_TOLERANCE,
            weighted_count,
        )
        # The report reads the existing month partition, so write it before overwriting that partition.
        changes_df = write_run_partition(
            changes_df.withColumnRenamed("column", "feature"), "changes", report
        )
        table.publish(replacement_df, months)
    return changes_df
