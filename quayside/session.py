"""Helpers for creating a Spark session and running Spark jobs concurrently."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# Performance tuning only; these settings do not affect results.
SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Each task writes to few partitions, so concurrent writers avoid a sort. A task that rewrites
    # existing rows reads up to 32 files, each potentially from a different partition.
    OPEN_FILES_SETTING: "33",
    # The executor and its Python worker hold several off-heap copies of each Arrow batch.
    ARROW_BATCH_SETTING: "4m",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Let long-running streams clean up the checkpoints of completed batches.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Every micro-batch runs the same plans, so reuse the generated code across batches.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    builder = SparkSession.builder.appName("quayside")
    return builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()


def create_local_session(
    cores: int, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a local-mode session with one shuffle partition per core."""
    local_settings = {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m",
    }
    return build_session({**local_settings, **(settings or {})})


def apply_default_setting(spark: SparkSession, name: str) -> None:
    """Apply a default from ``SETTINGS`` to an externally created session, unless already set."""
    if spark.conf.get(name, None) is None:
        spark.conf.set(name, SETTINGS[name])


def run_in_parallel(spark: SparkSession, *tasks: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order.

    Waits for all tasks to finish before returning or raising, so the caller can clean up safely.
    """
    with ThreadPoolExecutor(len(tasks) or 1) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
    return [future.result() for future in futures]
