"""Tests for result ordering and query plans, which row comparisons do not cover."""

import re
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from quayside.plans import audit, files, operations
from tests.building import settings
from tests.comparing import plan_of, collect_rows


@pytest.mark.parametrize(
    ("job", "column"),
    [
        (audit.source_file_summary, "source_file"),
        (audit.top_k_orders, "order_id"),
        (audit.filter_key_in, "order_id"),
        (operations.recent_loads, "recency"),
    ],
)
def test_rows_are_sorted_ascending_with_nulls_first(spark, sample_dir, job, column):
    result_df = job(spark, sample_dir)
    values = [row[result_df.columns.index(column)] for row in collect_rows(result_df)]
    assert len(values) > 1
    assert values == sorted(values, key=lambda value: (value is not None, value))


def test_export_is_globally_sorted_across_files(spark, sample_dir):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        paths = sorted(audit.sort_by_key(spark, sample_dir).inputFiles())
    ids = [
        i
        for path in paths
        for i in pq.read_table(urlparse(path).path)["order_id"].to_pylist()
    ]
    assert len(paths) > 1
    assert ids == sorted(ids)


def test_key_filter_is_pushed_down_to_parquet(spark, sample_dir):
    plan = plan_of(audit.filter_key_in(spark, sample_dir, ["ORD-1", "ORD-2"]))
    assert "PushedFilters: [In(order_id, [ORD-1,ORD-2])]" in plan


def test_top_k_orders_avoids_full_sort(spark, sample_dir):
    assert "TakeOrderedAndProject" in plan_of(audit.top_k_orders(spark, sample_dir))


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        (audit.table_row_count, ""),
        (audit.count_distinct_files, "source_file:string"),
        (audit.source_file_summary, "order_date:date,source_file:string"),
    ],
)
def test_scan_prunes_unused_columns(spark, sample_dir, job, columns):
    assert re.findall("ReadSchema: struct<(.*)>", plan_of(job(spark, sample_dir))) == [
        columns
    ]


def test_typed_scan_splits_each_line_once_without_shuffle(spark, sample_dir):
    plan = plan_of(files.csv_typed_scan(spark, sample_dir))
    assert plan.count("split(") == 1
    assert "Exchange" not in plan
