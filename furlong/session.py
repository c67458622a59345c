"""SparkSession setup and configuration shared by the CLI and the tests."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Optimise skewed joins even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile larger methods, so the widest projections must be split.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # A single rebuild generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every expression slows down wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

COMPACT_CODEC = "zstd"


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, a proxy for the expected data volume."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily enable shuffle file cleanup at job completion instead of waiting for GC."""
    return _override_setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )


def subset_key_joins(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily let joins skip the shuffle for data partitioned by a subset of the join keys."""
    return _override_setting(
        spark, "spark.sql.requireAllClusterKeysForCoPartition", "false"
    )


def compact_compression(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily use a compression codec that trades CPU time for smaller Parquet files."""
    return _override_setting(
        spark, "spark.sql.parquet.compression.codec", COMPACT_CODEC
    )


def override_shuffle_partitions(
    spark: SparkSession, num_partitions: int
) -> AbstractContextManager[None]:
    """Temporarily set the shuffle partition count so joins do not reshuffle inputs matching it."""
    return _override_setting(spark, "spark.sql.shuffle.partitions", str(num_partitions))


@contextmanager
def _override_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def build_session(
    app_name: str, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, none of which affect results.

    The master, memory and shuffle partitions are left to ``spark-submit`` or ``overrides``.
    """
    settings = SETTINGS | dict(overrides or {})
    return SparkSession.builder.appName(app_name).config(map=settings).getOrCreate()
