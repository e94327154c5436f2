"""SparkSession setup for the CLI. Library functions accept any session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Prevent checkpoints from accumulating indefinitely in long-running streams.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The default state store keeps all streaming state, including page bodies, on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # By default, Spark launches one task per file just to list a micro-batch's files.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
    # The topic jobs generate several hundred classes, but the default codegen cache holds only 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master, memory and shuffle partitions come from ``spark-submit``."""
    config = {**SETTINGS, **(settings or {})}
    return SparkSession.builder.appName("newsloom").config(map=config).getOrCreate()
