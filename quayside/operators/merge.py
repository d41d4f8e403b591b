"""Upsert a batch with one row per key into a table that may contain duplicate keys.

Spark cannot ``MERGE INTO`` Parquet, so the merged table is the union of three joins. Unlike a
full outer join, each of them can broadcast a small batch and split a skewed key.

``target`` may be a materialized subset of the table that covers all of the batch's keys. It is
then used to pre-filter the batch, so that rows with new keys are not shuffled.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count_if,
    lit,
    posexplode,
    struct,
    when,
)

from quayside.operators.joins import join_lookup, semi_join, split_by_candidate_keys
from quayside.storage.checkpoints import (
    MaterializedFrame,
    FrameLike,
    broadcast_if_small,
    is_broadcastable,
    plain,
)

# Update predicate over a target row and its matching batch row, both passed as structs.
Condition = Callable[[Column, Column], Column]


def always(_old: Column, _new: Column) -> Column:
    """Update every matched row, even with null, identical or older values."""
    return lit(True)


def differs_in(columns: Sequence[str]) -> Condition:
    """Update a row if any of these columns changes. The comparison is null-safe; NaN equals NaN."""
    return lambda old, new: _fields(old, columns) != _fields(new, columns)


def ranks_higher(order_cols: Sequence[str]) -> Condition:
    """Update a row only if the batch row sorts after it by ``order_cols``."""
    return lambda old, new: _fields(new, order_cols) > _fields(old, order_cols)


def latest_per_key(
    df: DataFrame, key: Sequence[str], order_cols: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Return the latest full row per key by ``order_cols``, plus any extra per-key aggregates.

    Nulls sort lowest and NaN highest. Unlike a window function, this uses partial aggregation to
    reduce a skewed key before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in (*key, *order_cols)]
    latest = F.max(struct(*order_cols, *value_cols)).alias("_winner")
    return (
        df.groupBy(*key)
        .agg(latest, *(agg.alias(name) for name, agg in extra_aggs.items()))
        .select(
            *(n if n in key else col("_winner")[n].alias(n) for n in df.columns),
            *extra_aggs
        )
    )


def get_matched_rows(
    target: FrameLike, batch: FrameLike, key: Sequence[str]
) -> DataFrame:
    """Return each matched target row as struct ``old``, with its batch row as struct ``new``."""
    if isinstance(target, MaterializedFrame) and not is_broadcastable(
        batch, *target.rows.columns
    ):
        batch, _ = split_by_candidate_keys(plain(batch), target, key)
    target = plain(target)
    if is_broadcastable(batch, *key) and not is_broadcastable(batch, *target.columns):
        # The full batch needs a shuffle, but broadcasting its keys filters out most of the target.
        target = semi_join(target, batch, key)
    row = struct(*target.columns)
    new = broadcast_if_small(batch, *target.columns).select(*key, row.alias("new"))
    return join_lookup(target.select(*key, row.alias("old")), new, key).select(
        "old", "new"
    )


def get_unmatched_rows(
    target: FrameLike, batch: FrameLike, key: Sequence[str]
) -> DataFrame:
    """Return the batch rows whose key is not in the target."""
    if is_broadcastable(target, *key):
        return plain(batch).join(
            broadcast_if_small(target, *key), list(key), "left_anti"
        )
    if isinstance(target, MaterializedFrame):
        candidates, unmatched = split_by_candidate_keys(plain(batch), target, key)
        return get_unmatched_rows(target.rows, candidates, key).unionByName(unmatched)
    # If the batch is small, Spark filters the target to the batch's keys before any shuffle.
    existing_keys = (
        target.select(*key)
        .distinct()
        .join(broadcast_if_small(batch, *key), list(key), "left_semi")
    )
    if is_broadcastable(batch, *key):
        existing_keys = broadcast(existing_keys)
    return plain(batch).join(existing_keys, list(key), "left_anti")


def get_retained_rows(
    target: FrameLike, batch: FrameLike, key: Sequence[str]
) -> DataFrame:
    """Return the target rows whose key is not in the batch."""
    if isinstance(target, MaterializedFrame) and not is_broadcastable(batch, *key):
        batch, _ = split_by_candidate_keys(plain(batch), target, key)
    return join_lookup(plain(target), broadcast_if_small(batch, *key), key, "left_anti")


def upsert(
    target: FrameLike,
    batch: FrameLike,
    key: Sequence[str],
    condition: Condition = always,
) -> DataFrame:
    """Return the merged table. A key that is duplicated in the target keeps its row count."""
    old, new = col("old"), col("new")
    merged_row = when(condition(old, new), new).otherwise(old).alias("row")
    return (
        get_retained_rows(target, batch, key)
        .unionByName(
            get_matched_rows(target, batch, key).select(merged_row).select("row.*")
        )
        .unionByName(
            get_unmatched_rows(target, batch, key).select(*plain(target).columns)
        )
    )


def compute_row_changes(
    target: FrameLike,
    batch: FrameLike,
    key: Sequence[str],
    condition: Condition = always,
) -> DataFrame:
    """Return the merge's changelog: ``weight`` is -1 for removed rows and 1 for added rows."""
    updated = get_matched_rows(target, batch, key).filter(
        condition(col("old"), col("new"))
    )
    row_images = updated.select(posexplode(array("old", "new")).alias("is_new", "row"))
    inserted = get_unmatched_rows(target, batch, key)
    inserted = inserted.select(*plain(target).columns, lit(1).alias("weight"))
    return row_images.select(
        "row.*", (2 * col("is_new") - 1).alias("weight")
    ).unionByName(inserted)


def count_merge_actions(
    target: FrameLike,
    batch: FrameLike,
    key: Sequence[str],
    condition: Condition = always,
) -> DataFrame:
    """Return one row with the counts of inserted, updated, and matched but unchanged rows."""
    is_updated = condition(col("old"), col("new")).alias("replaced")
    inserts = get_unmatched_rows(target, batch, key).select(
        lit(None).cast("boolean").alias("replaced")
    )
    return (
        get_matched_rows(target, batch, key)
        .select(is_updated)
        .unionByName(inserts)
        .agg(
            count_if(col("replaced").isNull()).alias("inserted"),
            count_if("replaced").alias("updated"),
            count_if(~col("replaced")).alias("unchanged"),
        )
    )


def _fields(row: Column, names: Sequence[str]) -> Column:
    return struct(*(row[name].alias(name) for name in names))
