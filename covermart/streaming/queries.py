"""Exposes the streaming jobs as named queries.

Each query processes the available feed files, stops, and returns its output table. The table and
checkpoint are stored under ``target``, so a later call with the same target processes only new
files. Without a target, each call reprocesses everything in a new scratch folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from covermart.period import DEFAULT_PERIOD, Period
from covermart.plans.contracts.holders import get_number_owners
from covermart.sources.catalog import Sources
from covermart.sources.schemas import to_ddl
from covermart.sources.scratch import ScratchSpace
from covermart.streaming import cancellations, claims, reminders
from covermart.streaming.feeds import FILES_PER_BATCH, read_feed_stream


def _get_stream_paths(spark: SparkSession, target: str | None) -> tuple[str, str]:
    base_path = target or ScratchSpace(spark).path("stream")
    return f"{base_path}/table", f"{base_path}/checkpoint"


def stream_claim_totals(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Return monthly claim totals per contract number, including all late-arriving claims."""
    table_path, checkpoint = _get_stream_paths(spark, target)
    feed_df = read_feed_stream(spark, folder, "claim", files_per_batch)
    claims.start_claim_totals(feed_df, table_path, checkpoint).awaitTermination()
    return claims.claim_totals_table(spark, table_path).read()


def stream_cancellation_upsert(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    buckets: int = cancellations.DEFAULT_BUCKETS,
) -> DataFrame:
    """Return the current cancel date per contract number, upserted from the three cancellation feeds."""
    table_path, checkpoint = _get_stream_paths(spark, target)
    feed_df = read_feed_stream(spark, folder, "cancellation", files_per_batch)
    cancellations.start_cancel_dates(
        feed_df, table_path, checkpoint, buckets=buckets
    ).awaitTermination()
    return cancellations.cancel_dates_table(spark, table_path).read().drop("bucket")


def stream_reminder_arrears(
    spark: SparkSession,
    folder: str,
    period: Period = DEFAULT_PERIOD,
    target: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Return monthly reminder counts and arrears per customer, deduplicating redelivered reminders."""
    table_path, checkpoint = _get_stream_paths(spark, target)
    feed_df = read_feed_stream(spark, folder, "reminder", files_per_batch)
    with ScratchSpace(spark) as scratch:
        owners_df = scratch.store(
            get_number_owners(Sources.from_folder(spark, folder), period.as_of),
            "owners",
        )
        reminders.start_arrears(
            feed_df, owners_df, table_path, checkpoint
        ).awaitTermination()
    return reminders.arrears_table(spark, table_path).read()


def stream_reminders_before_cancellation(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Return cancellations that followed a payment reminder within 90 days, using a stream-stream join."""
    table_path, checkpoint = _get_stream_paths(spark, target)
    streams = (
        read_feed_stream(spark, folder, feed, files_per_batch)
        for feed in ("reminder", "cancellation")
    )
    reminders.start_reminder_cancellation_join(
        *streams, table_path, checkpoint
    ).awaitTermination()
    return spark.read.schema(to_ddl(reminders.PAIR_COLUMNS)).parquet(table_path)
