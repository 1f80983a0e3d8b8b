"""Hadoop FileSystem helpers for any storage Spark can write to: HDFS, object stores or local disk."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.getFileStatus(hadoop_path).isFile()


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file, including its parent folders, if it does not exist."""
    file_system, hadoop_path = resolve_path(spark, path)
    file_system.createNewFile(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Return the paths that match the glob ``pattern``, sorted by name."""
    file_system, hadoop_path = resolve_path(spark, pattern)
    return (
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    )


def glob_parent_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Return the parent folder of each file that matches the glob ``pattern``."""
    return [path.rpartition("/")[0] for path in glob_paths(spark, pattern)]
