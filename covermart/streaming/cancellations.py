"""Upserts the three streaming cancellation feeds into a table of current cancel dates per contract number."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, expr, lit, unix_date
from pyspark.sql.streaming import StreamingQuery

from covermart.functions.dates import parse_compact_date
from covermart.operators.ranking import best_per_key
from covermart.rules import CANCELLATION_FEEDS
from covermart.sources import files
from covermart.sources.schemas import DATE, INT, TEXT
from covermart.streaming import feeds
from covermart.streaming.upsert import PartitionedTable, get_journal_path

DEFAULT_BUCKETS = 16
# Prefix of an empty marker file in the table folder, suffixed with the bucket count. Parquet readers skip it.
BUCKETS_MARKER = "_BUCKETS_"


def cancel_dates_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the table with the highest-priority cancellation record per contract number."""
    columns = dict(cpz=TEXT, src_name=TEXT, dt_canceled=DATE, load_dt=DATE, bucket=INT)
    return PartitionedTable(spark, path, columns, ["cpz", "bucket"], "bucket")


def winning_reports(reports: DataFrame) -> DataFrame:
    """Keep one record per contract number, ranked by feed priority, latest load, then earliest cancel date."""
    feed_priority = array_position(lit(list(CANCELLATION_FEEDS)), col("src_name"))
    order_by = [feed_priority, -unix_date("load_dt"), col("dt_canceled")]
    return best_per_key(
        reports, ["cpz", "bucket"], order_by, ["src_name", "dt_canceled", "load_dt"]
    )


def start_cancel_dates(
    cancellations_df: DataFrame,
    target: str,
    checkpoint: str,
    interval: str | None = None,
    buckets: int = DEFAULT_BUCKETS,
) -> StreamingQuery:
    """Stream cancellations into the table at ``target``, which is the query's only state.

    Contract numbers are hashed into ``buckets`` partitions, and a batch rewrites only those in which it
    updates an existing record. Choose enough buckets to keep each rewrite fast. The table records the
    bucket count and rejects a different one, which would create duplicate contract numbers.
    """
    table = cancel_dates_table(cancellations_df.sparkSession, target)
    _write_buckets_marker(table, buckets)
    bucketed_df = (
        cancellations_df.filter(col("src_name").isin(*CANCELLATION_FEEDS))
        .select(
            "cpz",
            "src_name",
            parse_compact_date("dat_storna").alias("dt_canceled"),
            "load_dt",
        )
        .dropna(subset=["cpz", "dt_canceled"])
        .withColumn("bucket", expr(f"int(pmod(xxhash64(cpz), {buckets}))"))
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(batch_df, winning_reports, get_journal_path(checkpoint, batch_id))

    return feeds.start(
        table.spark,
        bucketed_df.writeStream.foreachBatch(upsert_batch),
        checkpoint,
        interval,
    )


def _write_buckets_marker(table: PartitionedTable, buckets: int) -> None:
    marker_prefix = f"{table.path}/{BUCKETS_MARKER}"
    existing_counts = {
        int(path.rpartition("_")[2])
        for path in files.glob_paths(table.spark, f"{marker_prefix}*")
    }
    if existing_counts - {buckets}:
        raise ValueError(
            f"{table.path} has {max(existing_counts)} buckets, not {buckets}"
        )
    files.touch(table.spark, f"{marker_prefix}{buckets}")
