"""Incrementally updates monthly claim totals per contract number, with no cutoff for late-arriving claims."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, expr
from pyspark.sql.streaming import StreamingQuery

from covermart.functions.arithmetic import total
from covermart.functions.dates import parse_compact_date, month_key
from covermart.operators.ranking import best_per_key
from covermart.plans.facts.events import is_denied
from covermart.sources.schemas import COUNT, INT, TEXT, TOTAL
from covermart.streaming import feeds
from covermart.streaming.upsert import PartitionedTable, get_journal_path


def claim_totals_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the table with one row of claim totals per contract number and month."""
    columns = dict(
        cpz=TEXT, month_id=INT, claims=COUNT, paid=COUNT, denied=COUNT, payouts=TOTAL
    )
    return PartitionedTable(spark, path, columns, ["cpz", "month_id"], "month_id")


def aggregate_monthly_claims(claims_df: DataFrame) -> DataFrame:
    """Aggregate claims by contract number and month, counting only those reviewed in the month they occurred."""
    return (
        claims_df.withColumn("month_id", month_key(parse_compact_date("d_vzniku_pu")))
        .filter(
            col("cpz").isNotNull()
            & (col("month_id") == month_key(parse_compact_date("d_revidacie")))
        )
        .groupBy("cpz", "month_id")
        .agg(
            count("*").alias("claims"),
            expr("count_if(plnenie > 0) AS paid"),
            count_if(is_denied()).alias("denied"),
            total("plnenie").alias("payouts"),
        )
    )


def _get_latest_totals(totals: DataFrame) -> DataFrame:
    """Return the latest totals per key. Claims are append-only, so the highest claim count is the latest."""
    value_columns = ["claims", "paid", "denied", "payouts"]
    return best_per_key(totals, ["cpz", "month_id"], [-col("claims")], value_columns)


def start_claim_totals(
    claims_df: DataFrame, target: str, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Stream claims into the totals table at ``target``. A batch rewrites only the months it changes."""
    table = claim_totals_table(claims_df.sparkSession, target)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(
            batch_df, _get_latest_totals, get_journal_path(checkpoint, batch_id)
        )

    writer = (
        aggregate_monthly_claims(claims_df)
        .writeStream.outputMode("update")
        .foreachBatch(upsert_batch)
    )
    return feeds.start(claims_df.sparkSession, writer, checkpoint, interval)
