"""Spark session setup for the CLI. The library itself works with any session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Performance settings tuned for these jobs. None of them affects results.
SETTINGS = {
    # A monthly run compiles a few hundred classes. Keep them in the codegen cache for later steps and months.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Adaptive query execution regenerates the plan description after every stage; simple mode is cheaper.
    "spark.sql.ui.explainMode": "simple",
    # Skip capturing the Python call site of every Column, which slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "covermart", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The master, memory and shared directory are set through ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=SETTINGS | dict(settings or {}))
        .getOrCreate()
    )
