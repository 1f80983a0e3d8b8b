"""Reads the insurer's feeds as streams, and starts the queries that consume them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from covermart.sources import files
from covermart.sources.catalog import SourceError, Sources, get_table_path
from covermart.sources.schemas import to_ddl, table_columns

# Late data is always accepted, so state is never evicted. RocksDB keeps it on disk instead of on the heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress metrics would cost a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# Maximum files per micro-batch. A backlog is split into several batches, each committed separately.
FILES_PER_BATCH = 1_000


def read_feed_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Read a feed table as a Parquet file stream with its declared schema."""
    path = get_table_path(folder, table)
    if not files.exists(spark, path):
        raise SourceError(f"table {table} cannot be read: {path} does not exist")
    file_pattern = f"{path}/*.parquet"
    if files.is_file(spark, path):
        # The file source requires a folder or a glob, so express a single file as a glob.
        path = file_pattern = f"{path[:-1]}[{path[-1]}]"
    if any(files.glob_paths(spark, file_pattern)):
        # Validate the table first: with an explicit schema, a missing column would silently read as null.
        Sources.from_folder(spark, folder).table(table)
    reader = spark.readStream.schema(to_ddl(table_columns(table)))
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)


def start(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: str, interval: str | None
) -> StreamingQuery:
    """Start a query that triggers every ``interval`` or, if unset, processes the available data and stops.

    The state store settings apply only to this query and never override values set on the session.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    settings = dict(STATE_STORE_SETTINGS)
    if spark.sparkContext.master.startswith("local"):
        # State partitions are never coalesced, and the default of 200 state stores overloads one machine.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        return (
            writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
        )
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
