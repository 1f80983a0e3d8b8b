"""The published feature table, stored as Parquet and partitioned by month."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from covermart.operators.reshape import empty_dataframe
from covermart.sources import files
from covermart.sources.schemas import INT, to_ddl

log = logging.getLogger(__name__)

MONTH_COLUMN = "month_id"
# Marker file written to a month partition once all its files are in place. Parquet readers skip it.
PUBLISHED_MARKER = "_PUBLISHED"


class FeatureTable:
    """A table of month partitions, each of which is published in full and can be republished."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    def months(self) -> list[int]:
        """Return the fully published months."""
        return _parse_partition_months(
            files.glob_parent_folders(
                self.spark, f"{self._folder('*')}/{PUBLISHED_MARKER}"
            )
        )

    def unfinished_months(self) -> list[int]:
        """Return the months whose publish was interrupted. These partitions are never read."""
        published = self.months()
        all_months = _parse_partition_months(
            files.glob_paths(self.spark, self._folder("*"))
        )
        return [month for month in all_months if month not in published]

    def publish(self, df: DataFrame, months: Iterable[int]) -> None:
        """Overwrite only the partitions for ``months`` with the matching rows of ``df``.

        Spark replaces a partition only after all new files are written, so a run that fails earlier
        keeps the old data, and one that fails during the commit leaves the partition without a marker.
        """
        previous_files = {month: self._first_file(month) for month in months}
        df = df.filter(col(MONTH_COLUMN).isin(list(previous_files)))
        if len(previous_files) == 1:
            # A constant partition column lets Spark skip the sort before the write.
            df = df.withColumn(MONTH_COLUMN, lit(*previous_files))
        writer = df.write.mode("overwrite")
        writer.option("partitionOverwriteMode", "dynamic").partitionBy(
            MONTH_COLUMN
        ).parquet(self.path)
        for month, previous_file in previous_files.items():
            if self._first_file(month) == previous_file:
                # Dynamic partition overwrite skips a month with no rows, so clear its old data explicitly.
                log.warning(
                    "month %d of %s is published without any rows", month, self.path
                )
                df.drop(MONTH_COLUMN).limit(0).write.mode("overwrite").parquet(
                    self._folder(month)
                )
            files.touch(self.spark, f"{self._folder(month)}/{PUBLISHED_MARKER}")

    def read(
        self, months: Iterable[int], columns: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Read the given published ``months`` without listing the data files of other partitions.

        ``columns`` gives the names and types to read. It defaults to the schema of the latest requested
        month, and features missing from an earlier month are read as null.
        """
        months = sorted(months)
        unpublished = sorted(set(months).difference(self.months()))
        if unpublished:
            raise LookupError(
                f"{self.path} has no published month {', '.join(map(str, unpublished))}"
            )
        if not months:
            return empty_dataframe(self.spark, columns or {MONTH_COLUMN: INT})
        columns = columns or {
            MONTH_COLUMN: INT,
            **dict(self.spark.read.parquet(self._folder(months[-1])).dtypes),
        }
        reader = self.spark.read.schema(to_ddl(columns)).option("basePath", self.path)
        return reader.parquet(*map(self._folder, months)).selectExpr(
            MONTH_COLUMN, f"* EXCEPT ({MONTH_COLUMN})"
        )

    def _folder(self, month: int | str) -> str:
        return f"{self.path}/{MONTH_COLUMN}={month}"

    def _first_file(self, month: int) -> str | None:
        """Return a month's first data file. Names include the write job's id, so one file detects a rewrite."""
        return next(
            files.glob_paths(self.spark, f"{self._folder(month)}/*.parquet"), None
        )


def _parse_partition_months(folders: Iterable[str]) -> list[int]:
    return sorted(int(folder.rpartition("=")[2]) for folder in folders)
