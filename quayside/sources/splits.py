"""Increase parallelism for inputs that are too small for Spark to split."""

from pyspark.sql import DataFrame

from quayside.storage.folders import Folder

# Spark's minimum split size, and the input size below which task overhead dominates.
MIN_SPLIT_BYTES = 4 * 1024 * 1024
MIN_TASK_BYTES = 256 * 1024


def repartition_if_small(table: DataFrame, location: Folder) -> DataFrame:
    """Repartition a Parquet table if its input splits would leave cores idle.

    Useful before expensive per-row work. Large tables are never shuffled.
    """
    size = location.size_bytes()
    num_tasks = min(
        table.sparkSession.sparkContext.defaultParallelism, size // MIN_TASK_BYTES
    )
    num_splits = max(len(table.inputFiles()), size // MIN_SPLIT_BYTES, 1)
    return (
        table.repartition(num_tasks, *table.columns)
        if num_tasks >= 2 * num_splits
        else table
    )
