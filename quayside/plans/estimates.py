"""Approximate queries that trade a small, known error for a much cheaper pass over large tables."""

from pyspark.sql import DataFrame, SparkSession

from quayside.feed import ORDERS
from quayside.operators import bloom, sketches
from quayside.plans.common import read_target_and_loads
from quayside.sources.inputs import read_input
from quayside.storage.dataset import Dataset

SKEW_PRONE_COLUMNS = [
    "order_id",
    "product_name",
    "customer_email",
    "region",
    "source_file",
]


def approx_load_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct files, orders and customers per load day and across ``all`` days.

    The daily sketches are stored so they can be merged for any other date range.
    """
    daily = sketches.build_daily_sketches(read_input(spark, sf_dir, "target_orders"))
    stored = Dataset.new(spark, "sketches").store("daily_sketches", daily)
    return sketches.estimate_daily_counts(
        stored.unionByName(sketches.merge_daily_sketches(stored, "all"))
    )


# Exact counts used to validate the estimates.
EXACT_LOAD_SUMMARY_SQL = """
SELECT coalesce(day, 'all') AS load_day, count(*) AS total_rows,
       count(DISTINCT source_file) AS files, count(DISTINCT order_id) AS orders,
       count(DISTINCT customer_email) AS customers
FROM (SELECT *, coalesce(timezone('UTC', loaded_at)::DATE::VARCHAR, 'unknown') AS day
      FROM target_orders)
GROUP BY ROLLUP (day)"""


def approx_price_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate unit price quantiles per region to detect files priced in the wrong unit."""
    return sketches.estimate_price_quantiles(read_input(spark, sf_dir, "target_orders"))


def approx_hot_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find values that occur in at least 1% of staged rows and could skew a merge or report."""
    return sketches.find_frequent_values(
        read_input(spark, sf_dir, "staged_orders"), SKEW_PRONE_COLUMNS
    )


APPROX_HOT_VALUES_SQL = f"""
SELECT column_name, column_value, count(*) AS approx_rows
FROM staged_orders UNPIVOT (column_value FOR column_name IN ({", ".join(SKEW_PRONE_COLUMNS)}))
GROUP BY ALL HAVING 100 * approx_rows >= (SELECT count(*) FROM staged_orders)"""


def approx_known_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check staged order IDs against a stored Bloom filter; definitely new keys need no merge."""
    target, staged = read_target_and_loads(spark, sf_dir)
    bloom_filter = bloom.build_bloom_filter(target, ORDERS.key)
    stored_filter = Dataset.new(spark, "sketches").store(
        "order_id_filter", bloom_filter
    )
    return bloom.probe_keys(staged, stored_filter, ORDERS.key)
