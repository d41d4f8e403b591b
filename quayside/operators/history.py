"""Reconstruct the change history that upserts discard, using the staged loads."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, nullif, struct, when

from quayside.feed import ORDERS, Feed
from quayside.operators.backlog import STORED, Backlog
from quayside.operators.joins import semi_join_aggregated, join_lookup
from quayside.operators.merge import latest_per_key
from quayside.operators.running import (
    running_max,
    running_min,
    row_count,
    with_running_aggregates,
)
from quayside.storage.checkpoints import materialize_with_stats


def build_change_feed(
    target: DataFrame, loads: DataFrame, feed: Feed = ORDERS
) -> DataFrame:
    """Classify each merged row as an ``insert``, ``update`` or ``restamp`` (values unchanged)."""
    key = feed.key
    version_key = [*feed.key, "load_seq"]
    values = struct(*feed.values)
    accepted = Backlog(target, loads, key).accepted_rows()
    # A key's state after a load is its values, or null if its duplicate rows differ.
    state = when(F.min(values) == F.max(values), F.min(values)).alias("state")
    target_states = semi_join_aggregated(target.groupBy(*key).agg(state), loads, key)
    states = (
        accepted.groupBy(*version_key)
        .agg(state)
        .union(target_states.select(*key, lit(STORED), "state"))
    )
    previous = {"previous": running_max(struct("load_seq", "state"))}
    previous_states = with_running_aggregates(
        states, key, ["load_seq"], before=previous
    ).drop("state")
    change_type = (
        when(col("previous").isNull(), "insert")
        .when(col("previous.state") == values, "restamp")
        .otherwise("update")
    )
    return join_lookup(
        accepted,
        previous_states.filter(col("previous").isNotNull()),
        version_key,
        "left",
    ).select(
        "load_seq",
        "row_no",
        change_type.alias("change_type"),
        nullif(col("previous.load_seq"), lit(STORED)).alias("previous_load_seq"),
        *feed.table_columns,
    )


def build_version_history(loads: DataFrame, feed: Feed = ORDERS) -> DataFrame:
    """Build an SCD Type 2 history of each key, with version numbers and validity intervals."""
    key, order_by = feed.key, ["load_seq"]
    values = struct(*feed.values)
    deduplicated = latest_per_key(loads, [*key, "load_seq"], ["row_no"])
    previous = {"previous": running_max(struct("load_seq", values.alias("state")))}
    with_previous = with_running_aggregates(
        deduplicated, key, order_by, before=previous
    )
    versions = with_running_aggregates(
        with_previous.filter(~col("previous.state").eqNullSafe(values)).drop(
            "previous"
        ),
        key,
        order_by,
        before={"earlier": row_count()},
        after={"next": running_min(struct("load_seq", "loaded_at"))},
    )
    return versions.select(
        *key,
        (col("earlier") + 1).alias("version_no"),
        *feed.values,
        "load_seq",
        "source_file",
        col("loaded_at").alias("valid_from"),
        col("next.loaded_at").alias("valid_to"),
    )


def get_loads_as_of(loads: DataFrame, as_of: datetime) -> DataFrame:
    """Return all loads up to and including the last one with a row loaded before ``as_of``."""
    max_load_seq = (
        loads.filter(col("loaded_at") < as_of).agg(F.max("load_seq")).first()[0]
    )
    return loads.filter(col("load_seq") <= lit(max_load_seq))


def get_loads_from_folder(loads: DataFrame, folder: str) -> DataFrame:
    """Return the ``load_seq`` of each load with a source file under the URI prefix ``folder``."""
    return (
        loads.filter(col("source_file").startswith(folder))
        .select("load_seq")
        .distinct()
    )


def summarize_superseded_loads(loads: DataFrame, feed: Feed = ORDERS) -> DataFrame:
    """Count each load's still-current keys and, if none remain, report the superseding load."""
    key_counts = loads.groupBy(*feed.key, "load_seq").agg(count("*").alias("copies"))
    with_next_load = with_running_aggregates(
        key_counts,
        feed.key,
        ["load_seq"],
        after={"resent_by": running_min(col("load_seq"))},
    )
    current_count = count_if(col("resent_by").isNull())
    return with_next_load.groupBy("load_seq").agg(
        F.sum("copies").alias("rows_loaded"),
        count("*").alias("orders_sent"),
        current_count.alias("orders_current"),
        when(current_count == 0, F.max("resent_by")).alias("superseded_by"),
    )


def compare_reuploads(loads: DataFrame, feed: Feed = ORDERS) -> DataFrame:
    """Count added, dropped, changed and unchanged keys between consecutive versions of a file."""
    version_key = ["source_file", "load_seq"]
    pair_key = [*version_key, "previous_load_seq"]
    previous = {"previous_load_seq": running_max(col("load_seq"))}
    version_pairs = with_running_aggregates(
        loads.select(*version_key).distinct(), ["source_file"], ["load_seq"], previous
    )
    # A version takes part in up to two comparisons: as the new side and as the old one.
    comparison_sides = version_pairs.filter(
        col("previous_load_seq").isNotNull()
    ).select(
        "source_file",
        expr(
            "stack(2, load_seq, true, previous_load_seq, false) AS (load_seq, is_new)"
        ),
        struct("load_seq", "previous_load_seq").alias("pair"),
    )
    row = struct("row_no", struct(*feed.values).alias("state"))
    old, new = col("old"), col("new")
    return (
        loads.join(materialize_with_stats(comparison_sides).for_join(), version_key)
        .select("source_file", "pair.*", *feed.key, "is_new", row.alias("row"))
        .groupBy(*pair_key, *feed.key)
        .agg(
            F.max(when(~col("is_new"), col("row")))["state"].alias("old"),
            F.max(when(col("is_new"), col("row")))["state"].alias("new"),
        )
        .groupBy(*pair_key)
        .agg(
            count_if(old.isNull()).alias("added"),
            count_if(new.isNull()).alias("dropped"),
            count_if(old != new).alias("changed"),
            count_if(old == new).alias("unchanged"),
        )
    )
