"""Ships this package to the executors so Python tasks can import it without a separate installation."""

from __future__ import annotations

import io
import threading
from collections.abc import Iterator
from importlib import resources
from importlib.resources.abc import Traversable
from weakref import WeakSet
from zipfile import ZIP_DEFLATED, ZipFile

from pyspark import SparkContext
from pyspark.sql import SparkSession

from covermart.sources import files
from covermart.sources.scratch import ScratchSpace

_PACKAGE = "covermart"
_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Zip the package source to shared storage and register it with ``addPyFile``, once per SparkContext."""
    with _lock:
        if spark.sparkContext in _shipped_contexts:
            return
        buffer = io.BytesIO()
        with ZipFile(buffer, "w", ZIP_DEFLATED) as archive:
            for name, source in _iter_module_sources(
                resources.files(_PACKAGE), _PACKAGE
            ):
                archive.writestr(name, source)
        path = f"{ScratchSpace(spark).path(_PACKAGE)}.zip"
        file_system, hadoop_path = files.resolve_path(spark, path)
        stream = file_system.create(hadoop_path)
        try:
            stream.write(buffer.getvalue())
        finally:
            stream.close()
        spark.sparkContext.addPyFile(
            file_system.makeQualified(hadoop_path).toUri().toString()
        )
        _shipped_contexts.add(spark.sparkContext)


def _iter_module_sources(
    directory: Traversable, prefix: str
) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_module_sources(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()
