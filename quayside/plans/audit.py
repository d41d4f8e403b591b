"""Jobs that audit and repair the orders table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.loading.upkeep import DailyTotals, remove_duplicates
from quayside.operators import audit
from quayside.plans.common import (
    ORDER_TABLE,
    build_deduplicated_batch,
    create_orders_dataset,
)
from quayside.plans.merging import FOLDED_CTES, STAGED_CTES, VALUE_COLUMNS
from quayside.sources.inputs import read_input, read_inputs
from quayside.storage.folders import OwnedFolder, get_shared_folder

# Three updated and two inserted orders, used to verify that both change types were applied.
SPOT_CHECK_IDS = ("ORD-1002", "ORD-1005", "ORD-1008", "ORD-1016", "ORD-1017")

_LISTED = ", ".join(audit.LISTED_COLUMNS)


def load_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize the table in one row: row count, distinct source files and load time range."""
    return audit.summarize_table(_orders(spark, sf_dir))


LOAD_SUMMARY_SQL = """
FROM target_orders
SELECT count(*) AS total_rows, count(DISTINCT source_file) AS files_loaded,
       min(loaded_at) AS earliest_load, max(loaded_at) AS latest_load"""


def table_row_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the table's rows without reading any columns."""
    return load_summary(spark, sf_dir).select("total_rows")


TABLE_ROW_COUNT_SQL = f"SELECT total_rows FROM ({LOAD_SUMMARY_SQL})"


def count_distinct_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count distinct source files exactly, excluding files whose rows were all overwritten."""
    return load_summary(spark, sf_dir).select("files_loaded")


COUNT_DISTINCT_FILES_SQL = f"SELECT files_loaded FROM ({LOAD_SUMMARY_SQL})"


def source_file_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the current row count and order date range per source file, sorted by file."""
    return audit.summarize_by_file(_orders(spark, sf_dir)).orderBy("source_file")


FILE_SUMMARY_SELECT = """
SELECT source_file, count(*) AS row_count, min(order_date) AS min_date, max(order_date) AS max_date
GROUP BY ALL"""

SOURCE_FILE_SUMMARY_SQL = f"FROM target_orders {FILE_SUMMARY_SELECT}"


def rows_loaded_per_file(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count staged rows per source file, including both updates and inserts."""
    staged = read_input(spark, sf_dir, "staged_orders")
    return staged.groupBy("source_file").agg(F.count("*").alias("rows_loaded"))


ROWS_LOADED_PER_FILE_SQL = """
SELECT source_file, count(*) AS rows_loaded FROM staged_orders GROUP BY ALL"""


def project_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select the main order columns; the rest are pruned from the scan."""
    return audit.select_order_columns(_orders(spark, sf_dir))


PROJECT_COLUMNS_SQL = f"SELECT {_LISTED} FROM target_orders"


def top_k_orders(spark: SparkSession, sf_dir: str, count: int = 5) -> DataFrame:
    """Return the first ``count`` orders by ID as a preview of the table."""
    return audit.get_first_orders(_orders(spark, sf_dir), count)


TOP_K_ORDERS_SQL = f"{PROJECT_COLUMNS_SQL} ORDER BY ALL NULLS FIRST LIMIT 5"


def filter_key_in(
    spark: SparkSession, sf_dir: str, order_ids: Sequence[str] = SPOT_CHECK_IDS
) -> DataFrame:
    """Return all rows matching a short list of order IDs."""
    return audit.filter_by_order_ids(_orders(spark, sf_dir), order_ids)


FILTER_KEY_IN_SQL = f"{PROJECT_COLUMNS_SQL} WHERE order_id IN {SPOT_CHECK_IDS}"


def bulk_order_lookup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Look up all requested orders in one batch and flag those not found."""
    return audit.lookup_orders(
        *read_inputs(spark, sf_dir, "target_orders", "order_lookups")
    )


BULK_ORDER_LOOKUP_SQL = """
SELECT request_id, a.order_id, t.order_id IS NOT NULL AS found,
       product_name, quantity, unit_price, region, source_file
FROM (SELECT DISTINCT * FROM order_lookups WHERE order_id IS NOT NULL) a
LEFT JOIN target_orders t ON a.order_id = t.order_id"""


def sort_by_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export ranked orders to Parquet, globally sorted by order ID when read in file name order."""
    ranked_orders = audit.rank_orders_by_id(_orders(spark, sf_dir))
    export_folder = OwnedFolder(get_shared_folder(spark), "listing")
    ranked_orders.write.parquet(export_folder.path)
    return spark.read.schema(ranked_orders.schema).parquet(export_folder.path)


SORT_BY_KEY_SQL = f"""
SELECT rank() OVER (ORDER BY order_id) AS key_rank, {_LISTED} FROM target_orders"""


def duplicate_order_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report duplicate order IDs, which can occur because key uniqueness is not enforced."""
    return audit.describe_duplicates(_orders(spark, sf_dir))


DUPLICATE_ORDER_IDS_SQL = f"""
SELECT order_id, count(*) AS copies, count(DISTINCT struct_pack({VALUE_COLUMNS})) AS variants,
       list_sort(list_distinct(list(source_file))) AS source_files, max(loaded_at) AS latest_load
FROM target_orders GROUP BY order_id HAVING copies > 1"""


def repair_duplicate_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate the stored table, keeping the latest row per order and quarantining the rest."""
    dataset = create_orders_dataset(spark, sf_dir, "repair")
    remove_duplicates(dataset, ORDER_TABLE)
    return dataset.read(ORDER_TABLE)


REPAIR_DUPLICATE_ORDERS_SQL = """
SELECT * FROM target_orders
QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY loaded_at DESC, source_file DESC, product_name DESC, quantity DESC, unit_price DESC,
             order_date DESC, customer_email DESC, region DESC) = 1"""


def column_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile null, empty and distinct counts and maximum lengths; the loader only checks types."""
    return audit.profile_columns(_orders(spark, sf_dir))


COLUMN_PROFILE_SQL = """
WITH cells AS (
    FROM (SELECT COLUMNS(*)::VARCHAR
          FROM (SELECT * REPLACE (if(unit_price = 0, 0, unit_price) AS unit_price)
                FROM target_orders))
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*))))
SELECT d.column_name, count(c.column_name) - count(cell) AS null_rows,
       count(DISTINCT cell) AS distinct_values,
       if(column_type = 'VARCHAR', count(*) FILTER (cell = ''), NULL) AS empty_rows,
       if(column_type = 'VARCHAR', max(length(cell))::INT, NULL) AS max_length
FROM (DESCRIBE target_orders) d LEFT JOIN cells c ON c.column_name = d.column_name
GROUP BY d.column_name, column_type"""


def daily_totals_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build control totals by order date and region, then update them incrementally on upsert."""
    totals = DailyTotals(create_orders_dataset(spark, sf_dir, "totals"), ORDER_TABLE)
    totals.rebuild()
    totals.upsert_orders(build_deduplicated_batch(spark, sf_dir))
    return totals.read()


DAILY_TOTALS_REFRESH_SQL = f"""
WITH {STAGED_CTES}, {FOLDED_CTES}
SELECT order_date, region, count(*) AS row_count,
       coalesce(sum(quantity), 0)::DECIMAL(38, 0) AS units,
       coalesce(sum(quantity::DECIMAL(19, 0) * round(
           if(abs(unit_price) < 1e12, unit_price, NULL)::VARCHAR::DECIMAL(38, 22), 2
       )::DECIMAL(19, 2)), 0)::DECIMAL(38, 2) AS revenue
FROM upserted GROUP BY ALL"""


def _orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_input(spark, sf_dir, "target_orders")
