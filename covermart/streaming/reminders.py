"""Streaming jobs for payment reminders: arrears per customer, and cancellations that follow a reminder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from covermart.functions.arithmetic import total
from covermart.functions.dates import parse_compact_date, month_key
from covermart.operators.joins import spread_join
from covermart.sources.schemas import AMOUNT, COUNT, DATE, ID, INT, TEXT, TOTAL
from covermart.streaming import feeds
from covermart.streaming.upsert import PartitionedTable, get_journal_path

FOLLOW_UP_DAYS = 90

LEDGER_COLUMNS = dict(
    cpz=TEXT, printed=DATE, typ_upom=TEXT, dlzne_poistne=AMOUNT, month_id=INT
)
ARREARS_COLUMNS = dict(
    customerid=ID,
    month_id=INT,
    reminders=COUNT,
    policies=COUNT,
    sum_owed=TOTAL,
    last_printed=DATE,
)
PAIR_COLUMNS = dict(cpz=TEXT, dt_canceled=DATE, printed=DATE, days_between=INT)


def arrears_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the table with one row of arrears per customer and month."""
    return PartitionedTable(
        spark, path, ARREARS_COLUMNS, ["customerid", "month_id"], "month_id"
    )


def _with_printed_date(reminders_df: DataFrame) -> DataFrame:
    return reminders_df.withColumn("printed", parse_compact_date("d_tlac_upom")).dropna(
        subset=["cpz", "printed"]
    )


def start_arrears(
    reminders_df: DataFrame,
    owners_df: DataFrame,
    target: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Stream reminders into monthly arrears per customer, deduplicating redelivered reminders.

    ``owners_df`` holds distinct pairs of ``cpz`` and ``customerid``. State is a month-partitioned ledger
    table of distinct reminders in the checkpoint folder. Each batch drops duplicates before the shuffle,
    appends the new reminders, and recomputes arrears only for the months it contains.
    """
    spark = reminders_df.sparkSession
    target_table = arrears_table(spark, target)
    ledger = PartitionedTable(
        spark, f"{checkpoint}/ledger", LEDGER_COLUMNS, list(LEDGER_COLUMNS), "month_id"
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        months = ledger.upsert(
            batch_df, lambda df: df.distinct(), get_journal_path(checkpoint, batch_id)
        )
        if months:
            target_table.replace(
                _aggregate_arrears_by_customer(ledger.read(months), owners_df)
            )

    entries_df = (
        _with_printed_date(reminders_df)
        .withColumn("month_id", month_key("printed"))
        .select(*LEDGER_COLUMNS)
    )
    return feeds.start(
        spark, entries_df.writeStream.foreachBatch(upsert_batch), checkpoint, interval
    )


def _aggregate_arrears_by_customer(
    reminders_df: DataFrame, owners_df: DataFrame
) -> DataFrame:
    """Aggregate arrears by customer and month, pre-aggregating by contract number to avoid join skew."""
    contract_totals_df = reminders_df.groupBy("cpz", "month_id").agg(
        count("*").alias("reminders"),
        F.sum("dlzne_poistne").alias("sum_owed"),
        F.max("printed").alias("last_printed"),
    )
    return (
        spread_join(contract_totals_df, owners_df, "cpz")
        .groupBy("customerid", "month_id")
        .agg(
            F.sum("reminders").alias("reminders"),
            count("*").alias("policies"),
            total("sum_owed").alias("sum_owed"),
            F.max("last_printed").alias("last_printed"),
        )
    )


def join_reminders_to_cancellations(
    reminders_df: DataFrame, cancellations_df: DataFrame, days: int = FOLLOW_UP_DAYS
) -> DataFrame:
    """Join distinct cancellations to distinct reminders for the same contract number up to ``days`` earlier.

    The join key also includes a time bucket, and each reminder is exploded into its own bucket and the
    next. This limits each row's join candidates to about half a year instead of the contract's full
    history. There is no watermark, because either side may arrive arbitrarily late.
    """

    def time_bucket_expr(date_expr: str) -> str:
        return f"floor(unix_date({date_expr}) / {days + 1})"

    bucket_range_expr = f"sequence({time_bucket_expr('printed')}, {time_bucket_expr(f'printed + {days}')})"
    distinct_reminders_df = (
        _with_printed_date(reminders_df).select("cpz", "printed").dropDuplicates()
    )
    bucketed_reminders_df = distinct_reminders_df.selectExpr(
        "*", f"explode({bucket_range_expr}) AS slot"
    )
    bucketed_cancellations_df = (
        cancellations_df.select(
            "cpz", parse_compact_date("dat_storna").alias("dt_canceled")
        )
        .dropna()
        .dropDuplicates()
        .selectExpr("*", f"{time_bucket_expr('dt_canceled')} AS slot")
    )
    return (
        bucketed_cancellations_df.join(bucketed_reminders_df, ["cpz", "slot"])
        .selectExpr(
            "cpz",
            "dt_canceled",
            "printed",
            "datediff(dt_canceled, printed) AS days_between",
        )
        .filter(f"days_between BETWEEN 0 AND {days}")
    )


def start_reminder_cancellation_join(
    reminders_df: DataFrame,
    cancellations_df: DataFrame,
    target: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each reminder-cancellation pair exactly once to the table at ``target``."""
    pairs_df = join_reminders_to_cancellations(reminders_df, cancellations_df)
    writer = pairs_df.writeStream.format("parquet").option("path", target)
    return feeds.start(reminders_df.sparkSession, writer, checkpoint, interval)
