"""Intermediate tables in the shared folder that the cluster names in ``spark.checkpoint.dir``.

A result with several readers is written once and read back. Unlike a cache it survives the loss of
any executor, cuts the lineage, and lets each reader prune columns and push filters down.
"""

from __future__ import annotations

import tempfile
import uuid
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from covermart.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    return _local_temp_folder()


@cache
def _local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="covermart-")


class ManagedFolder:
    """A new, uniquely named folder under ``parent``. These are the only folders the library deletes."""

    def __init__(
        self, spark: SparkSession, parent: str, prefix: str = "covermart"
    ) -> None:
        self._folder = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        self._file_system, self._location = files.resolve_path(spark, self._folder)
        self._file_system.mkdirs(self._location)

    def path(self, label: str) -> str:
        """Return a unique path inside the folder."""
        return f"{self._folder}/{label}-{uuid.uuid4().hex[:12]}"

    def store(self, df: DataFrame, label: str) -> DataFrame:
        """Materialize ``df`` in this folder and return a DataFrame that reads the result."""
        return store(df, label, self.path(label))

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._file_system.delete(self._location, True)


class ScratchSpace(ManagedFolder):
    """A temporary folder for intermediate tables, inside the shared folder.

    It is deleted on exit from a ``with`` block. Otherwise it is kept until the Spark application ends,
    because a DataFrame returned to the caller may still read from it.
    """

    def __init__(self, spark: SparkSession) -> None:
        super().__init__(spark, get_shared_folder(spark))
        self._file_system.deleteOnExit(self._location)

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *_: object) -> None:
        self.remove()


def store(
    df: DataFrame, label: str, target: str | None = None, mode: str = "errorifexists"
) -> DataFrame:
    """Write ``df`` as Parquet to ``target`` (default: a scratch path) and read it back."""
    spark = df.sparkSession
    path = target or ScratchSpace(spark).path(label)
    df.write.mode(mode).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def write_run_partition(
    df: DataFrame, label: str, target: str | None = None
) -> DataFrame:
    """Like ``store``, but write to the next partition (``run=1``, ``run=2``, ...) of ``target``.

    This lets a job be rerun without overwriting the reports of earlier runs.
    """
    if target is None:
        return store(df, label)
    run_folders = files.glob_paths(df.sparkSession, f"{target}/run=*")
    latest_run = max(
        (int(folder.rpartition("=")[2]) for folder in run_folders), default=0
    )
    return store(df, label, f"{target}/run={latest_run + 1}")
