"""Publishing jobs exposed as named queries.

Each writes to the feature table at ``target``, or to a new scratch table, and returns a report read
back from the written data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, zeroifnull

from covermart.functions.arithmetic import total
from covermart.jobs import monthly
from covermart.period import DEFAULT_PERIOD, Period, month_span
from covermart.plans.features import layout
from covermart.sources.catalog import Sources
from covermart.sources.feature_table import FeatureTable
from covermart.sources.scratch import ScratchSpace


def _table(spark: SparkSession, target: str | None) -> FeatureTable:
    return FeatureTable(spark, target or ScratchSpace(spark).path("features"))


def monthly_run(
    spark: SparkSession,
    tables: str | Sources,
    period: Period = DEFAULT_PERIOD,
    target: str | None = None,
) -> DataFrame:
    """Build 139 features per customer from the 33 sources, publish the month, and return summary columns."""
    table = _table(spark, target)
    monthly.run_month(Sources.of(spark, tables), period, table)
    return table.read([period.month_id]).select(layout.SUMMARY_COLUMNS)


def monthly_backfill(
    spark: SparkSession,
    tables: str | Sources,
    first_month: int = DEFAULT_PERIOD.month_id,
    last_month: int = DEFAULT_PERIOD.month(2),
    target: str | None = None,
) -> DataFrame:
    """Backfill consecutive months in order, resuming any interrupted run, and return summary columns."""
    table = _table(spark, target)
    monthly.backfill(Sources.of(spark, tables), first_month, last_month, table)
    return table.read(month_span(first_month, last_month)).select(
        layout.SUMMARY_COLUMNS
    )


def month_restatement(
    spark: SparkSession,
    tables: str | Sources,
    period: Period = DEFAULT_PERIOD,
    target: str | None = None,
) -> DataFrame:
    """Restate a published month to include late-arriving feed rows and return the changed values."""
    return monthly.restate_month(
        Sources.of(spark, tables), period, _table(spark, target)
    )


def history_publish(
    spark: SparkSession, tables: str | Sources, target: str | None = None
) -> DataFrame:
    """Load history into the feature table, republish the latest month, and return monthly totals.

    Republishing is an idempotency check for a new table: it must overwrite the month, not append to it.
    """
    sources = Sources.of(spark, tables)
    table = _table(spark, target)
    months = monthly.load_history(sources, table)
    monthly.load_history(sources, table, months[-1:])
    return (
        table.read(months, monthly.HISTORY_COLUMNS)
        .groupBy("month_id")
        .agg(
            count("*").alias("customers"),
            zeroifnull(F.sum("c_active_ins")).alias("active_contracts"),
            total("sum_payment_year_ins").alias("annual_premium"),
            total("sum_payout_ins_m").alias("payouts"),
        )
    )
