"""Input and setup helpers shared across jobs."""

from pyspark.sql import DataFrame, SparkSession

from quayside.feed import ORDERS
from quayside.operators.previews import deduplicate_loads
from quayside.sources.inputs import read_input, read_inputs, read_repartitioned_input
from quayside.storage.checkpoints import MaterializedFrame, materialize_with_stats
from quayside.storage.dataset import Dataset

ORDER_TABLE = "orders"


def read_arrivals_and_lines(spark: SparkSession, sf_dir: str) -> list[DataFrame]:
    """Read the arrival events and the raw lines of the uploads they reference."""
    return [
        read_input(spark, sf_dir, "arrivals"),
        read_repartitioned_input(spark, sf_dir, "upload_lines"),
    ]


def read_target_and_loads(spark: SparkSession, sf_dir: str) -> list[DataFrame]:
    """Read the target orders table and its staged loads."""
    return read_inputs(spark, sf_dir, "target_orders", "staged_orders")


def build_deduplicated_batch(spark: SparkSession, sf_dir: str) -> MaterializedFrame:
    """Materialize the latest staged row per order for reuse in joins."""
    return materialize_with_stats(
        deduplicate_loads(read_input(spark, sf_dir, "staged_orders"))
    )


def create_orders_dataset(spark: SparkSession, sf_dir: str, label: str) -> Dataset:
    """Create a dataset with an ``orders`` table initialized from ``target_orders``."""
    dataset = Dataset.new(spark, label)
    orders = read_input(spark, sf_dir, "target_orders")
    dataset.create_table(ORDER_TABLE, ORDERS.table_schema, orders, ORDERS.key)
    return dataset
