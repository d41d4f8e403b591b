"""Preview how staged loads (``load_seq``, ``row_no`` and the table's columns) change a table."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    bitwise_not,
    bool_or,
    col,
    collect_list,
    count,
    count_distinct,
    lit,
    struct,
    trim,
    when,
    zeroifnull,
)

from quayside.feed import ORDERS, Feed
from quayside.functions.numbers import sum_where
from quayside.functions.text import ascii_upper
from quayside.operators.audit import find_duplicate_keys
from quayside.operators.joins import (
    semi_join_aggregated,
    join_lookup,
    semi_join,
    anti_join,
)
from quayside.operators.merge import (
    latest_per_key,
    get_matched_rows,
    get_unmatched_rows,
)
from quayside.operators.running import with_running_aggregates, total
from quayside.storage.checkpoints import checkpoint, materialize_with_stats

LOAD_ORDER = ["load_seq", "row_no"]


def deduplicate_loads(
    loads: DataFrame, feed: Feed = ORDERS, **extra_aggs: Column
) -> DataFrame:
    """Keep each key's last row from the latest load that contains it, regardless of its dates."""
    return latest_per_key(loads, feed.key, LOAD_ORDER, **extra_aggs)


def preview_updates(
    target: DataFrame, loads: DataFrame, feed: Feed = ORDERS
) -> DataFrame:
    """Return the new values and changed columns of each row the deduplicated loads overwrite."""
    old, new = col("old"), col("new")
    changed_cols = [
        when(~old[name].eqNullSafe(new[name]), name) for name in feed.values
    ]
    return get_matched_rows(target, deduplicate_loads(loads, feed), feed.key).select(
        "new.*",
        old["source_file"].alias("old_source_file"),
        array_compact(array(*changed_cols)).alias("changed_columns"),
    )


def preview_inserts(
    target: DataFrame, loads: DataFrame, feed: Feed = ORDERS
) -> DataFrame:
    """Return the deduplicated rows with new keys, each with the first load containing its key."""
    batch = deduplicate_loads(loads, feed, first_load_seq=F.min("load_seq"))
    return get_unmatched_rows(target, batch, feed.key).select(
        *feed.table_columns, "first_load_seq"
    )


def find_duplicates_within_loads(
    target: DataFrame, loads: DataFrame, feed: Feed = ORDERS
) -> DataFrame:
    """Find keys duplicated within a load, flagging those also in the target or an earlier load."""
    key, load_key = feed.key, ["load_seq", *feed.key]
    duplicate_keys = materialize_with_stats(find_duplicate_keys(loads, load_key))
    duplicate_stats = (
        semi_join(loads, duplicate_keys, load_key)
        .groupBy(*load_key)
        .agg(
            count("*").alias("copies"),
            F.min("row_no").alias("first_row_no"),
            count_distinct(struct(*feed.values)).alias("variants"),
        )
    )
    all_keys = loads.select(*load_key).unionByName(
        target.select(*key), allowMissingColumns=True
    )
    key_presence = all_keys.groupBy(*key).agg(
        bool_or(col("load_seq").isNull()).alias("in_target"),
        F.min("load_seq").alias("first_load_seq"),
    )
    return join_lookup(
        duplicate_stats, semi_join_aggregated(key_presence, duplicate_keys, key), key
    ).select(
        *duplicate_stats.columns,
        "in_target",
        (col("first_load_seq") < col("load_seq")).alias("in_earlier_load"),
    )


def find_near_duplicate_ids(target: DataFrame, loads: DataFrame) -> DataFrame:
    """Find new order ids that match a target id, ignoring surrounding spaces and ASCII case."""
    normalized_id = ascii_upper(trim("order_id")).alias("folded")
    staged_ids = loads.groupBy("order_id").agg(
        count("*").alias("staged_rows"), F.min("load_seq").alias("first_load_seq")
    )
    target_ids = target.select("order_id").distinct()
    new_ids = anti_join(staged_ids, target_ids, ["order_id"]).select(
        normalized_id,
        col("order_id").alias("staged_order_id"),
        "staged_rows",
        "first_load_seq",
    )
    existing_ids = target_ids.select(
        normalized_id, col("order_id").alias("target_order_id")
    )
    return new_ids.join(existing_ids, "folded").select(
        "staged_order_id", "target_order_id", "staged_rows", "first_load_seq"
    )


def count_risky_overwrites(target: DataFrame, loads: DataFrame) -> DataFrame:
    """Count, per load, the staged/target row pairs matched on order id and the risky ones.

    A risky pair nulls a value, backdates the order or changes its region. An order may have very
    many rows on both sides, so each metric joins the staged rows to pre-aggregated target counts
    to avoid a many-to-many join.
    """
    compare_cols = [
        "order_id",
        "order_date",
        "region",
        _null_bitmask(ORDERS.values).alias("nulls"),
    ]
    sent = loads.select("load_seq", *compare_cols)
    target_counts = target.groupBy(*compare_cols).agg(count("*").alias("copies"))
    stored = checkpoint(semi_join(target_counts, loads, ["order_id"]))
    metrics = ["matched", "erasing", "backdating", "region_moves"]
    counts = [
        fn(stored, sent)
        for fn in (
            _count_matched_pairs,
            _count_same_region_pairs,
            _count_backdated_pairs,
        )
    ]
    combined = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), counts)
    return combined.groupBy("load_seq").agg(
        *(zeroifnull(F.sum(m)).alias(m) for m in metrics)
    )


def _null_bitmask(columns: list[str]) -> Column:
    return sum(
        col(name).isNull().cast("int") * (1 << n) for n, name in enumerate(columns)
    )


def _count_matched_pairs(stored: DataFrame, sent: DataFrame) -> DataFrame:
    """Count all pairs, those that null a value, and potential region changes (both regions set)."""
    # The collected list is bounded: an order has at most one entry for each of the 64 null masks.
    null_patterns = (
        stored.groupBy("order_id", "nulls")
        .agg(
            F.sum("copies").alias("copies"),
            sum_where(col("region").isNotNull(), "copies").alias("placed"),
        )
        .groupBy("order_id")
        .agg(
            collect_list(struct("nulls", "copies")).alias("patterns"),
            F.sum("copies").alias("matched"),
            F.sum("placed").alias("placed"),
        )
    )

    def add_null_overwrites(acc: Column, pattern: Column) -> Column:
        newly_null = col("nulls").bitwiseAND(bitwise_not(pattern["nulls"]))
        return acc + when(newly_null != 0, pattern["copies"]).otherwise(0)

    return join_lookup(sent, null_patterns, ["order_id"], "left").select(
        "load_seq",
        "matched",
        aggregate("patterns", lit(0).cast("bigint"), add_null_overwrites).alias(
            "erasing"
        ),
        when(col("region").isNotNull(), col("placed")).alias("region_moves"),
    )


def _count_same_region_pairs(stored: DataFrame, sent: DataFrame) -> DataFrame:
    """Return negated counts of same-region pairs, which offset the potential region changes."""
    join_key = ["order_id", "region"]
    with_region = stored.filter(col("region").isNotNull())
    adjustments = with_region.groupBy(*join_key).agg(
        (-F.sum("copies")).alias("region_moves")
    )
    return join_lookup(sent, adjustments, join_key).select("load_seq", "region_moves")


def _count_backdated_pairs(stored: DataFrame, sent: DataFrame) -> DataFrame:
    """Count the pairs whose target order date is later than the staged one."""
    join_key = ["order_id", "order_date"]
    staged_dates = semi_join(
        sent.select(*join_key, lit(0).alias("copies")), stored, ["order_id"]
    )
    date_counts = (
        staged_dates.union(stored.select(*join_key, "copies"))
        .filter(col("order_date").isNotNull())
        .groupBy(*join_key)
        .agg(F.sum("copies").alias("copies"))
    )
    running_aggs = {"backdating": total(col("copies"))}
    later_counts = with_running_aggregates(
        date_counts, ["order_id"], ["order_date"], after=running_aggs
    )
    return join_lookup(sent, later_counts.filter("backdating > 0"), join_key).select(
        "load_seq", "backdating"
    )
