"""Spark session configuration for the warehouse jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Runtime settings that can be changed on an active session. None of them affects results.
JOB_SETTINGS = {
    # Optimize skewed joins even when doing so introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # By default a partition is split only above 256 MB and five times the median size. With few partitions, even
    # a key holding a third of all rows stays below that threshold.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # Prefer a shuffled hash join to a sort-merge join when every build-side partition is below this size at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # One megabyte of an extract holds about 80,000 rows, enough to justify a task when cores would otherwise be idle.
    "spark.sql.files.openCostInBytes": "1m",
    # Preserve AND/OR short-circuiting: do not eagerly evaluate subexpressions of the right operand.
    "spark.sql.subexpressionElimination.skipForShortcutExpr": "true",
    # Write output partitions (a table and its quarantine, or a fact table's months) concurrently to avoid a sort.
    "spark.sql.maxConcurrentOutputFileWriters": "64",
    # Late rows are never dropped, so streaming state grows with key cardinality and must be stored off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Static settings that only take effect at application startup.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Above 2,000 shuffle partitions Spark averages block sizes, which would hide data skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # A refresh runs several hundred generated classes; the default cache of 100 would compile them repeatedly.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def apply_job_settings(
    spark: SparkSession, extra_settings: Mapping[str, str] | None = None
) -> None:
    """Apply ``JOB_SETTINGS`` and ``extra_settings`` without overriding values already set on the session."""
    for name, value in {**JOB_SETTINGS, **(extra_settings or {})}.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session for the warehouse jobs. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("tillhouse").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    apply_job_settings(spark)
    return spark
