"""SparkSession setup and config overrides for tests."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from smeltery.session import build_session

_SETTINGS = {
    # Use a time zone with DST to verify that results do not depend on the session time zone.
    "spark.sql.session.timeZone": "America/New_York",
    "spark.sql.shuffle.partitions": "3",
    "spark.default.parallelism": "3",
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.memory": "4g",
    # Plans run once over a few rows, so the JVM's optimizing compiler would only add overhead.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
}


def create_local_session() -> SparkSession:
    """Create a small local session that retries failed tasks once to mimic cluster retries."""
    spark = build_session("local[8,2]", _SETTINGS)
    spark.sparkContext.setLogLevel("ERROR")
    return spark


@contextmanager
def override_conf(spark: SparkSession, name: str, value: object) -> Iterator[None]:
    """Override a Spark config value for the duration of a `with` block."""
    original_value = spark.conf.get(name)
    spark.conf.set(name, str(value))
    try:
        yield
    finally:
        spark.conf.set(name, original_value)


def override_broadcast_threshold(spark: SparkSession, max_bytes: int):
    """Temporarily set the auto-broadcast threshold to `max_bytes`; -1 disables auto-broadcast."""
    return override_conf(spark, "spark.sql.autoBroadcastJoinThreshold", max_bytes)
