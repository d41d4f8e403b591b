"""Tests for the operators that mitigate data skew by spreading hot keys across tasks."""

import random
import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lag,
    spark_partition_id,
    struct,
    timestamp_seconds,
    when,
    xxhash64,
    zeroifnull,
)

from quayside.loading.files import parse_arrival_lines
from quayside.operators import running as running_module
from quayside.operators.joins import join_lookup, semi_join, anti_join
from quayside.operators.merge import get_unmatched_rows, upsert
from quayside.operators.running import (
    running_max,
    running_min,
    row_count,
    with_running_aggregates,
    total,
)
from quayside.sources import splits
from quayside.sources.inputs import read_repartitioned_input
from quayside.storage import checkpoints
from quayside.storage.checkpoints import materialize_with_stats
from tests.building import make_df, settings
from tests.comparing import assert_same_rows, plan_of, collect_rows

SMALL_PARTITIONS_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame in which a third of the rows have key 0."""
    key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    with settings(spark, SMALL_PARTITIONS_CONF):
        df = spark.range(0, 90_000, 1, 16)
        yield df.select("id", key.alias("key"), xxhash64("id").alias("payload"))


def largest_task_share(df):
    partition_ids = df.withColumn("task", spark_partition_id()).toArrow()["task"]
    return max(
        count["counts"] for count in partition_ids.value_counts().to_pylist()
    ) / len(partition_ids)


def test_join_to_aggregate_splits_hot_key(skewed):
    counts_df = skewed.groupBy("key").count()
    assert largest_task_share(skewed.join(counts_df, "key")) > 1 / 3
    assert largest_task_share(join_lookup(skewed, counts_df, ["key"])) < 0.1


def test_skewed_upload_is_parsed_across_many_tasks(spark, skewed):
    lines_df = skewed.selectExpr(
        "key AS upload_id", "id + 2 AS line_no", "string(payload) AS line_text"
    )
    arrivals_df = spark.range(90_000).selectExpr(
        "id AS arrival_seq",
        "id AS upload_id",
        "'b' AS bucket_name",
        "'a.csv' AS object_name",
    )
    parsed_df = parse_arrival_lines(
        arrivals_df.withColumn("arrived_at", timestamp_seconds("upload_id")), lines_df
    )
    assert largest_task_share(parsed_df) < 0.1


def test_running_aggregates_split_hot_key(skewed, monkeypatch):
    monkeypatch.setattr(running_module, "SLICE_ROWS", 500)
    assert (
        largest_task_share(
            with_running_aggregates(skewed, ["key"], ["id"], {"ahead": row_count()})
        )
        < 0.1
    )


@pytest.mark.parametrize("group", [[], ["g"]])
@pytest.mark.parametrize("slice_rows", [1, 40, 499, 500])
def test_running_aggregates_match_window_functions(
    spark, monkeypatch, group, slice_rows
):
    monkeypatch.setattr(running_module, "SLICE_ROWS", slice_rows)
    rng = random.Random(3)
    value_pools = (
        ["hot"] * 30 + [None, *"abcdefghij"],
        [None, "", "x", "é"],
        [None, -5, 0, 3, 8],
    )
    data = [(*(rng.choice(pool) for pool in value_pools), n) for n in range(500)]
    df = make_df(spark, data, "g string, major string, v bigint, minor bigint")
    value, order_by = col("v"), ["major", "minor"]

    window = Window.partitionBy(*group).orderBy(*order_by)
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    following = window.rowsBetween(1, Window.unboundedFollowing)
    expected_df = df.select(
        "*",
        zeroifnull(F.sum(value).over(preceding)),
        lag(value).over(window),
        F.min(value).over(following),
        F.count("*").over(following),
    )
    actual_df = with_running_aggregates(
        df,
        group,
        order_by,
        before={"sum": total(value), "previous": running_max(struct(*order_by, "v"))},
        after={"min": running_min(value), "count": row_count()},
    )
    assert_same_rows(
        actual_df.withColumn("previous", col("previous.v")), collect_rows(expected_df)
    )


def test_small_batch_filters_table_before_shuffle(spark, skewed):
    batch = materialize_with_stats(make_df(spark, [(0,), (-1,)], "key bigint"))
    unmatched_df = get_unmatched_rows(skewed, batch, ["key"])
    counts_df = semi_join(
        skewed.groupBy("key", (col("id") % 2).alias("part")).count(), batch, ["key"]
    )
    for plan in map(plan_of, (unmatched_df, counts_df)):
        operators = re.findall(
            r"^\(\d+\) (Range|BroadcastHashJoin|Exchange)", plan, re.MULTILINE
        )
        assert operators[operators.index("Range") + 1] == "BroadcastHashJoin"
    assert_same_rows(unmatched_df, [(-1,)])


def test_upsert_broadcasts_keys_when_batch_exceeds_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(checkpoints, "BROADCAST_LIMIT_BYTES", 100)
    schema = "key string, text string"
    long_text = "x" * 1000
    target_df = make_df(spark, [("a", "old"), ("a", "older"), ("b", "old")], schema)
    batch = materialize_with_stats(
        make_df(spark, [("a", long_text), ("c", long_text)], schema)
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        merged_df = upsert(target_df, batch, ["key"])
        assert re.findall(r"SortMergeJoin (\w+)", plan_of(merged_df)) == ["Inner"]
        assert_same_rows(
            merged_df,
            [("a", long_text), ("a", long_text), ("b", "old"), ("c", long_text)],
        )


def test_repartitions_only_tables_with_too_few_splits(spark, sample_dir, monkeypatch):
    def is_shuffled(task_bytes, split_bytes):
        monkeypatch.setattr(splits, "MIN_TASK_BYTES", task_bytes)
        monkeypatch.setattr(splits, "MIN_SPLIT_BYTES", split_bytes)
        return "Exchange" in plan_of(
            read_repartitioned_input(spark, sample_dir, "upload_lines")
        )

    assert is_shuffled(task_bytes=1, split_bytes=10**9)
    assert not is_shuffled(task_bytes=10**9, split_bytes=10**9)
    assert not is_shuffled(task_bytes=1, split_bytes=10)


def test_broadcasts_only_when_measured_size_is_within_limit(spark, monkeypatch):
    df = make_df(spark, [("x" * 1000,), ("y",), ("y",), (None,)], "key string")
    keys = materialize_with_stats(df.filter("key IS DISTINCT FROM 'y'"))
    assert keys.count == 2
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for limit, expect_broadcast in [(2000, True), (1000, False)]:
            monkeypatch.setattr(checkpoints, "BROADCAST_LIMIT_BYTES", limit)
            assert (
                "Broadcast" in plan_of(semi_join(df, keys, ["key"]))
            ) == expect_broadcast
            assert_same_rows(anti_join(df, keys, ["key"]), [("y",), ("y",)])
