"""Post-load audit queries for the order table."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    length,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import StringType, StructField

from quayside.feed import ORDERS, AUDIT_COLUMNS, Feed
from quayside.operators.joins import semi_join_aggregated, join_lookup
from quayside.operators.merge import latest_per_key
from quayside.operators.running import with_running_aggregates, total
from quayside.storage.checkpoints import checkpoint

# Order columns included in audit output.
LISTED_COLUMNS = [
    "order_id",
    "product_name",
    "quantity",
    "unit_price",
    "region",
    "source_file",
]


def summarize_table(df: DataFrame) -> DataFrame:
    """Return one row with the row count, distinct source file count and range of load times."""
    return df.agg(
        count("*").alias("total_rows"),
        count_distinct("source_file").alias("files_loaded"),
        F.min("loaded_at").alias("earliest_load"),
        F.max("loaded_at").alias("latest_load"),
    )


def summarize_by_file(df: DataFrame, weight: str | None = None) -> DataFrame:
    """Return the current row count and order date range for each source file.

    ``weight`` names a column holding the number of table rows that each input row represents.
    """
    return df.groupBy("source_file").agg(
        (F.sum(weight) if weight else count("*")).alias("row_count"),
        F.min("order_date").alias("min_date"),
        F.max("order_date").alias("max_date"),
    )


def select_order_columns(df: DataFrame) -> DataFrame:
    """Select the order columns included in audit output."""
    return df.select(*LISTED_COLUMNS)


def get_first_orders(df: DataFrame, limit: int) -> DataFrame:
    """Return the first ``limit`` rows by order id, breaking ties on the other selected columns."""
    return select_order_columns(df).orderBy(*LISTED_COLUMNS).limit(limit)


def filter_by_order_ids(df: DataFrame, order_ids: Sequence[str]) -> DataFrame:
    """Return all rows for a few orders, sorted by id. The filter is pushed down to the Parquet scan."""
    return (
        select_order_columns(df)
        .filter(col("order_id").isin(list(order_ids)))
        .orderBy("order_id")
    )


def lookup_orders(df: DataFrame, lookups: DataFrame) -> DataFrame:
    """Return the matches for each ``request_id`` and ``order_id``, or one row with ``found`` false."""
    requests = (
        lookups.filter(col("order_id").isNotNull())
        .select("request_id", "order_id")
        .distinct()
    )
    # Skewed partitions can be split on both sides of an inner join. An outer join would not allow
    # that on the table side, which may contain duplicate keys.
    matched = requests.join(select_order_columns(df), "order_id").withColumn(
        "found", lit(True)
    )
    existing_ids = semi_join_aggregated(
        df.select("order_id").distinct(), lookups, ["order_id"]
    )
    unmatched = join_lookup(requests, existing_ids, ["order_id"], "left_anti")
    return matched.unionByName(
        unmatched.withColumn("found", lit(False)), allowMissingColumns=True
    ).select("request_id", "order_id", "found", *LISTED_COLUMNS[1:])


def rank_orders_by_id(df: DataFrame) -> DataFrame:
    """Return orders sorted by id, with ``key_rank``: 1 plus the number of rows with a smaller id."""
    key_counts = df.groupBy("order_id").agg(count("*").alias("copies"))
    ranks = with_running_aggregates(
        key_counts, [], ["order_id"], before={"ahead": total(col("copies"))}
    )
    ranked = join_lookup(select_order_columns(df), ranks, ["order_id"]).select(
        (col("ahead") + 1).alias("key_rank"), *LISTED_COLUMNS
    )
    # Row ids let the sort spread even exact duplicates over several tasks. The checkpoint keeps
    # the ids stable across retries and avoids recomputing the join in the sort's sampling pass.
    numbered = checkpoint(ranked.withColumn("_row", monotonically_increasing_id()))
    return numbered.orderBy("key_rank", "_row").drop("_row")


def find_duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the keys that have more than one row. Only the key columns are read."""
    return df.groupBy(*key).count().filter(col("count") > 1).select(*key)


def describe_duplicates(df: DataFrame, feed: Feed = ORDERS) -> DataFrame:
    """Return each duplicate key's row count, variant count, source files and latest load time."""
    duplicates = join_lookup(
        df, find_duplicate_keys(df, feed.key), feed.key, "left_semi"
    )
    return duplicates.groupBy(*feed.key).agg(
        count("*").alias("copies"),
        count_distinct(struct(*feed.values)).alias("variants"),
        sort_array(collect_set("source_file")).alias("source_files"),
        F.max("loaded_at").alias("latest_load"),
    )


def deduplicate_by_load_time(df: DataFrame, feed: Feed = ORDERS) -> DataFrame:
    """Return the most recently loaded row for each key, breaking ties on the other columns."""
    return latest_per_key(df, feed.key, [*AUDIT_COLUMNS, *feed.values])


def get_removed_duplicates(df: DataFrame, deduplicated_df: DataFrame) -> DataFrame:
    """Return the rows removed from ``df`` by deduplication, counting identical ones in ``copies``."""
    negated = deduplicated_df.withColumn("copies", lit(-1))
    weighted = df.withColumn("copies", lit(1)).unionByName(negated)
    return (
        weighted.groupBy(*df.columns)
        .agg(F.sum("copies").alias("copies"))
        .filter("copies > 0")
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return null and distinct counts per column, plus empty count and maximum length for strings.

    Each column is read and aggregated separately. Multiple distinct counts in one aggregation would
    duplicate every row, at its full width, once per count.
    """
    return reduce(DataFrame.union, (_profile_column(df, field) for field in df.schema))


def _profile_column(df: DataFrame, field: StructField) -> DataFrame:
    value = col("value")
    is_string = field.dataType == StringType()

    def count_rows_where(condition: Column) -> Column:
        return zeroifnull(F.sum(when(condition, col("count"))))

    value_counts = df.groupBy(col(field.name).alias("value")).count()
    return value_counts.agg(
        lit(field.name).alias("column_name"),
        count_rows_where(value.isNull()).alias("null_rows"),
        count(value).alias("distinct_values"),
        (count_rows_where(value == "") if is_string else lit(None))
        .cast("bigint")
        .alias("empty_rows"),
        (F.max(length(value)) if is_string else lit(None))
        .cast("int")
        .alias("max_length"),
    )
