"""Spark session setup with defaults tuned for the jobs. None of the settings affect results."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

MAX_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile methods above this size, so Spark should fall back from whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "recordmill",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def unsorted_writes(spark: SparkSession, partitions: int) -> Iterator[None]:
    """Temporarily let each task use concurrent writers for up to `partitions` output partitions instead of sorting."""
    previous_limit = spark.conf.get(MAX_WRITERS_SETTING)
    # Add one because Spark falls back to sorting as soon as the limit is reached.
    spark.conf.set(MAX_WRITERS_SETTING, partitions + 1)
    try:
        yield
    finally:
        spark.conf.set(MAX_WRITERS_SETTING, previous_limit)
