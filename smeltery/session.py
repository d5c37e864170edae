"""SparkSession setup for the CLI."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Let one job write valid and rejected rows to several directories without sorting first.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    # Wide files can generate methods above this size, which the JVM does not JIT-compile.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # A run or micro-batch generates more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # There are no session-specific classes, and per-session class loaders slow plan compilation.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording a Python call site for every column expression slows plan building severalfold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("smeltery")
    if master is not None:
        builder = builder.master(master)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()
