"""Upserts micro-batches into a partitioned Parquet table that has one row per key."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, struct

from covermart.operators.reshape import empty_dataframe, union_all
from covermart.sources import files
from covermart.sources.schemas import to_ddl
from covermart.sources.scratch import ManagedFolder, ScratchSpace

# Marks a staged copy of merged partitions as fully written.
COMPLETE_MARKER = "_COMPLETE"

# Selects one row per key from existing and incoming rows. Duplicate input rows must not change the result.
Resolver = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class PartitionedTable:
    """A Parquet table that is unique on ``keys`` and partitioned by one low-cardinality key column."""

    spark: SparkSession
    path: str
    columns: Mapping[str, str]
    keys: Sequence[str]
    partition: str

    def read(self, partitions: Sequence[int] | None = None) -> DataFrame:
        """Read the whole table or only ``partitions``. A table that was never written reads as empty."""
        folders = self._stored_folders(partitions)
        if not folders:
            return empty_dataframe(self.spark, self.columns)
        return (
            self._reader()
            .option("basePath", self.path)
            .parquet(*folders)
            .select(*self.columns)
        )

    def replace(self, rows: DataFrame) -> None:
        """Overwrite only the partitions present in ``rows``."""
        writer = rows.hint("rebalance", self.partition).write.mode("overwrite")
        writer.option("partitionOverwriteMode", "dynamic").partitionBy(
            self.partition
        ).parquet(self.path)

    def append(self, rows: DataFrame) -> None:
        """Append ``rows`` as new files without modifying existing ones."""
        writer = rows.hint("rebalance", self.partition).write.mode("append")
        writer.partitionBy(self.partition).parquet(self.path)

    def upsert(
        self, batch_df: DataFrame, resolve: Resolver, journal_path: str
    ) -> list[int]:
        """Upsert ``batch_df`` into the table and return the partition values present in the batch.

        Incoming rows superseded by an existing row are dropped, and rows with new keys are appended. Only
        partitions with updated rows are rewritten, so a replay or a batch of duplicates is a no-op.
        Overwrites are not atomic across partitions, so the new data is first staged under ``journal_path``,
        which must be unique to the batch. If a run fails mid-overwrite, the replay recovers from there.
        """
        for staged_path in files.glob_parent_folders(
            self.spark, f"{journal_path}-*/*/{COMPLETE_MARKER}"
        ):
            self.replace(self._reader().parquet(staged_path))
        with ScratchSpace(self.spark) as scratch:
            incoming_df = scratch.store(
                resolve(batch_df).select(*self.columns), "offered"
            )
            partitions = self._partitions_of(incoming_df)
            if self._stored_folders(partitions):
                self._apply(
                    scratch.store(
                        self._changes(incoming_df, partitions, resolve), "changes"
                    ),
                    journal_path,
                )
            elif partitions:
                self.append(incoming_df)
        return partitions

    def _changes(
        self, incoming_df: DataFrame, partitions: Sequence[int], resolve: Resolver
    ) -> DataFrame:
        """Return the incoming rows to insert or update, with a ``replaces`` flag that is true for updates."""
        matched_df = self._keyed(self.read(partitions)).join(
            self._keyed(incoming_df), "key", "left_semi"
        )
        resolved_df = resolve(union_all([matched_df.select("row.*"), incoming_df]))
        joined_df = self._keyed(resolved_df).join(
            matched_df.withColumnRenamed("row", "stored"), "key", "left"
        )
        return joined_df.filter("NOT row <=> stored").selectExpr(
            "row.*", "stored IS NOT NULL AS replaces"
        )

    def _apply(self, changes_df: DataFrame, journal_path: str) -> None:
        stale_partitions = self._partitions_of(changes_df.filter("replaces"))
        needs_rewrite = col(self.partition).isin(stale_partitions)
        if stale_partitions:
            unchanged_df = self._keyed(self.read(stale_partitions)).join(
                self._keyed(changes_df), "key", "left_anti"
            )
            merged_df = union_all(
                [
                    unchanged_df.select("row.*"),
                    changes_df.filter(needs_rewrite).drop("replaces"),
                ]
            )
            self._replace_safely(merged_df, journal_path)
        inserts_df = changes_df.filter(~needs_rewrite).drop("replaces")
        if not inserts_df.isEmpty():
            self.append(inserts_df)

    def _keyed(self, rows: DataFrame) -> DataFrame:
        """Pack each row into ``key`` and ``row`` structs. Struct fields are compared null-safely."""
        return rows.select(
            struct(*self.keys).alias("key"), struct(*self.columns).alias("row")
        )

    def _partitions_of(self, rows: DataFrame) -> list[int]:
        return [row[0] for row in rows.select(self.partition).distinct().collect()]

    def _replace_safely(self, rows: DataFrame, journal_path: str) -> None:
        parent, _, prefix = journal_path.rpartition("/")
        staging_folder = ManagedFolder(self.spark, parent, prefix)
        staged_path = staging_folder.path("merged")
        rows.write.parquet(staged_path)
        files.touch(self.spark, f"{staged_path}/{COMPLETE_MARKER}")
        self.replace(self._reader().parquet(staged_path))
        staging_folder.remove()

    def _reader(self) -> DataFrameReader:
        return self.spark.read.schema(to_ddl(self.columns))

    def _stored_folders(self, partitions: Sequence[int] | None) -> list[str]:
        folders = files.glob_paths(self.spark, f"{self.path}/{self.partition}=*")
        if partitions is None:
            return list(folders)
        return [
            folder for folder in folders if int(folder.rpartition("=")[2]) in partitions
        ]


def get_journal_path(checkpoint: str, batch_id: int) -> str:
    """Return the path prefix where a batch's merged partitions are staged during the overwrite."""
    return f"{checkpoint}/merging/batch-{batch_id}"
