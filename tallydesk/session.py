"""SparkSession configuration and concurrent submission of independent Spark jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# Static settings that cannot be changed after the session starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Jobs and micro-batches reuse a few hundred generated classes; the default cache holds 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Artifact isolation gives each stream its own class loader, which recompiles those classes.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column costs several JVM calls per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Defaults that the cluster configuration or the caller can override.
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Optimize skewed joins even if that adds a shuffle to the next stage.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The default INT96 type has no statistics, which prevents data skipping on timestamp filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # By default, every AQE update renders the full plan for the Spark UI, which is disabled.
    "spark.sql.ui.explainMode": "simple",
    # Streaming jobs keep every seen ID in state, which the default state store holds on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def _local_defaults(num_cores: int) -> dict[str, str]:
    """Return partition settings that use all local cores on inputs of a few megabytes."""
    return {
        "spark.sql.shuffle.partitions": str(num_cores),
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(num_cores),
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
        "spark.sql.files.openCostInBytes": "512k",
    }


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a SparkSession tuned for these jobs. The tuning does not affect results."""
    options = {**STARTUP_SETTINGS, **(settings or {})}
    spark = SparkSession.builder.appName(app_name).config(map=options).getOrCreate()
    local_conf = (
        _local_defaults(spark.sparkContext.defaultParallelism)
        if is_local(spark)
        else {}
    )
    spark_conf = spark.sparkContext.getConf()
    for key, default in (SQL_DEFAULTS | local_conf).items():
        spark.conf.set(key, spark_conf.get(key, default))
    return spark


def run_concurrently(spark: SparkSession, tasks: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in order.

    The final stage of a single action rarely saturates a cluster. All tasks finish before the
    first failure is raised, so no writes are in progress when the caller sees the error.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
    return [future.result() for future in futures]
