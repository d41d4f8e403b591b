"""Input tables for the built-in jobs, each stored as ``<name>.parquet`` in a shared folder."""

from pyspark.sql import DataFrame, SparkSession

from quayside.feed import ORDERS
from quayside.sources.splits import repartition_if_small
from quayside.storage.folders import Folder

_ORDER_ROW_DDL = ", ".join(
    f"{f.name} {f.dataType.simpleString()}" for f in ORDERS.table_schema
)

SCHEMAS = {
    "arrivals": (
        "arrival_seq bigint, upload_id bigint, bucket_name string, object_name string,"
        " content_type string, size_bytes bigint, uploaded_at timestamp, arrived_at timestamp"
    ),
    "upload_lines": "upload_id bigint, line_no bigint, line_text string",
    "staged_orders": f"load_seq bigint, row_no bigint, {_ORDER_ROW_DDL}",
    "target_orders": _ORDER_ROW_DDL,
    "bucket_notices": "notice_id bigint, published_at timestamp, payload string",
    "loader_logs": (
        "entry_id bigint, logged_at timestamp, execution_id bigint, severity string,"
        " message string"
    ),
    "order_lookups": "request_id bigint, order_id string",
    "schema_fields": (
        "table_name string, field_no bigint, field_name string, field_type string,"
        " field_mode string, field_comment string"
    ),
    "events": (
        "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double,"
        " props string"
    ),
}


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table with its declared schema to avoid a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def read_repartitioned_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table, repartitioning it if small to parallelize expensive per-row work."""
    df = read_input(spark, folder, name)
    return repartition_if_small(df, Folder(spark, f"{folder}/{name}.parquet"))


def read_inputs(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read multiple input tables and return them in the given order."""
    return [read_input(spark, folder, name) for name in names]
