"""Running totals, lag/lead values and ranks within groups of any size, or over a whole table.

A window function processes each group in a single task. Here, sampled boundaries range-partition
the groups into slices: small groups are rarely split, while large ones get many slices. The window
runs within each slice, and one partial aggregate per slice carries the result across boundaries.
Sampling affects only how the work is distributed, never the result.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    collect_list,
    desc,
    get,
    greatest,
    least,
    lit,
    pmod,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from quayside.operators.joins import join_lookup
from quayside.storage.checkpoints import materialize_with_stats

# Average rows per slice. Slices grow if this would need more than MAX_CUTS / 2 boundaries.
SLICE_ROWS = 20_000
# Caps both broadcasts: the slice boundaries, and at most two partial aggregates per boundary.
MAX_CUTS = 65_535


@dataclass(frozen=True)
class MergeableAggregate:
    """An aggregate whose partial results over two row ranges can be merged."""

    value: Column
    fold: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def total(value: Column) -> MergeableAggregate:
    """Return a running sum of ``value``, which is 0 for an empty window."""
    return MergeableAggregate(
        value, F.sum, lambda left, right: zeroifnull(left) + zeroifnull(right)
    )


def row_count() -> MergeableAggregate:
    """Return a running row count."""
    return total(lit(1))


def running_max(value: Column) -> MergeableAggregate:
    """Return a running maximum. For a struct led by the order columns, this acts as ``lag``."""
    return MergeableAggregate(value, F.max, greatest)


def running_min(value: Column) -> MergeableAggregate:
    """Return a running minimum. For a struct led by the order columns, this acts as ``lead``."""
    return MergeableAggregate(value, F.min, least)


def with_running_aggregates(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    before: Mapping[str, MergeableAggregate] | None = None,
    after: Mapping[str, MergeableAggregate] | None = None,
) -> DataFrame:
    """Add aggregates over the rows ``before`` or ``after`` each row within its group.

    Both exclude the current row. ``order_cols`` must be unique within a group and sort ascending,
    with nulls first. Empty ``group_cols`` treats the whole table as one group.
    """
    aggs = [(name, agg, asc) for name, agg in (before or {}).items()]
    aggs += [(name, agg, desc) for name, agg in (after or {}).items()]
    slice_key = [*group_cols, "_slice"]
    local_aggs = {
        name: _over_preceding_rows(a.fold(a.value), slice_key, order_cols, sort)
        for name, a, sort in aggs
    }
    materialized = materialize_with_stats(df)
    if materialized.count <= SLICE_ROWS:
        single_slice = materialized.rows.coalesce(1).withColumn(
            "_slice", spark_partition_id()
        )
        results = (
            a.combine(local_aggs[name], lit(None)).alias(name) for name, a, _ in aggs
        )
        return single_slice.select(*df.columns, *results)

    sliced = _with_slices(materialized.rows, materialized.count, group_cols, order_cols)
    partial_aggs = (a.fold(a.value).alias(name) for name, a, _ in aggs)
    cross_slice_aggs = (
        _over_preceding_rows(a.fold(col(name)), group_cols, ["_slice"], sort).alias(
            f"_carried_{name}"
        )
        for name, a, sort in aggs
    )
    carried = (
        sliced.filter("_is_cut")
        .groupBy(*slice_key)
        .agg(*partial_aggs)
        .select(*slice_key, *cross_slice_aggs)
    )
    return join_lookup(
        sliced.withColumns(local_aggs), broadcast(carried), slice_key, "left"
    ).select(
        *df.columns,
        *(
            a.combine(col(name), col(f"_carried_{name}")).alias(name)
            for name, a, _ in aggs
        ),
    )


def with_search_sorted_index(
    df: DataFrame, name: str, array: str, value: Column, max_length: int
) -> DataFrame:
    """Add column ``name``: the count of entries <= ``value`` in ascending ``array``; 0 for null.

    No array may have more than ``max_length`` entries. The binary search is unrolled into one
    projection per step, so that it stays in generated code.
    """
    df = df.withColumn(name, lit(0))
    for bit in reversed(range(max_length.bit_length())):
        next_index = col(name) + (1 << bit)
        should_advance = get(array, next_index - 1) <= value
        df = df.withColumn(name, when(should_advance, next_index).otherwise(col(name)))
    return df


def _over_preceding_rows(
    aggregate: Column,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    direction: Callable[[str], Column],
) -> Column:
    window = Window.partitionBy(*group_cols).orderBy(*map(direction, order_cols))
    return aggregate.over(window.rowsBetween(Window.unboundedPreceding, -1))


def _with_slices(
    df: DataFrame, count: int, group_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Add ``_slice`` (the row's slice index in its group) and ``_is_cut`` (the group is split)."""
    sample_interval = max(SLICE_ROWS, 2 * count // MAX_CUTS)
    max_boundaries = min(MAX_CUTS, 4 * count // sample_interval)
    sort_key = struct(*order_cols)
    sample_hash = xxhash64(*group_cols, *order_cols)
    boundaries = (
        df.select(*group_cols, *order_cols)
        .filter(pmod(sample_hash, lit(sample_interval)) == 0)
        .orderBy(sample_hash, *group_cols, *order_cols)
        .limit(max_boundaries)
        .groupBy(*group_cols)
        .agg(sort_array(collect_list(sort_key)).alias("_cuts"))
    )
    if group_cols:
        sliced = join_lookup(df, broadcast(boundaries), group_cols, "left")
    else:
        sliced = df.withColumn("_cuts", boundaries.scalar())
    sliced = with_search_sorted_index(
        sliced, "_slice", "_cuts", sort_key, max_boundaries
    )
    return sliced.withColumn("_is_cut", col("_cuts").isNotNull()).drop("_cuts")
