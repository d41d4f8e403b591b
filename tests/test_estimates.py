"""Approximate jobs match the exact results within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest
from pyspark.sql.functions import concat, lit

from quayside.operators import bloom
from quayside.plans import estimates, operations
from tests.comparing import collect_rows, run_sql
from tests.odd_tables import write_tables


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def folder(request, spark, sample_dir, tmp_path_factory):
    if request.param == "sample":
        return sample_dir
    return write_tables(
        tmp_path_factory.mktemp("tables"), 2 if request.param == "odd" else None
    )


def query_sorted_groups(data_dir, sql):
    groups = defaultdict(list)
    for key, value in collect_rows(run_sql(data_dir, sql)):
        groups[key].append(value)
    return {key: sorted(values) for key, values in groups.items()}


def assert_quantiles(sorted_values, approx_quantiles):
    rank_tolerance = 0.01 * len(sorted_values) + 1
    for probability, estimate in zip((0.5, 0.95, 0.99), approx_quantiles, strict=True):
        min_rank = bisect_left(sorted_values, estimate) + 1
        max_rank = bisect_right(sorted_values, estimate)
        assert min_rank <= max_rank
        assert (
            min_rank - rank_tolerance
            <= probability * len(sorted_values)
            <= max_rank + rank_tolerance
        )


def test_distinct_counts_per_day_and_overall(spark, folder):
    exact = {
        row[0]: row
        for row in collect_rows(run_sql(folder, estimates.EXACT_LOAD_SUMMARY_SQL))
    }
    for day, total_rows, *approx_counts in collect_rows(
        estimates.approx_load_summary(spark, folder)
    ):
        _, exact_total_rows, *exact_counts = exact.pop(day)
        assert total_rows == exact_total_rows
        assert approx_counts == pytest.approx(exact_counts, rel=0.05)
    assert not exact


def test_price_quantiles(spark, folder):
    sql = "SELECT region, unit_price FROM target_orders WHERE isfinite(unit_price)"
    exact = query_sorted_groups(folder, sql)
    approx_df = estimates.approx_price_quantiles(spark, folder)
    for region, count, min_price, *quantiles, max_price in collect_rows(approx_df):
        prices = exact.pop(region)
        assert (count, min_price, max_price) == (len(prices), prices[0], prices[-1])
        assert_quantiles(prices, quantiles)
    assert not exact


def test_latency_quantiles(spark, folder):
    exact = query_sorted_groups(folder, operations.UPLOAD_LATENCIES_SQL)
    for day, count, on_time_count, *quantiles in collect_rows(
        operations.upload_latency_quantiles(spark, folder)
    ):
        latencies = exact.pop(day)
        assert (count, on_time_count) == (len(latencies), bisect_right(latencies, 20))
        assert_quantiles(latencies, quantiles)
    assert not exact


def test_known_keys_have_no_false_negatives_and_few_false_positives(spark, folder):
    sql = "SELECT order_id, order_id IN (SELECT order_id FROM target_orders) FROM staged_orders"
    is_known = dict(collect_rows(run_sql(folder, sql)))
    probe_results = collect_rows(estimates.approx_known_keys(spark, folder))
    assert sorted(order_id for order_id, _ in probe_results) == sorted(is_known)
    assert all(
        maybe_known for order_id, maybe_known in probe_results if is_known[order_id]
    )
    new_key_results = [
        maybe_known for order_id, maybe_known in probe_results if not is_known[order_id]
    ]
    assert sum(new_key_results) <= max(5, 0.02 * len(new_key_results))


def test_bloom_filter_size_and_false_positive_rate_at_scale(spark):
    keys_df = spark.range(400_000).select("id", concat(lit("ORD-"), "id").alias("key"))
    bloom_filter = bloom.build_bloom_filter(keys_df.filter("id < 200000"), ["key"])
    assert bloom_filter.count() * len(bloom.WORD_COLUMNS) * 8 < 2.5 * 200_000
    positive_count = (
        bloom.probe_keys(keys_df, bloom_filter, ["key"]).filter("maybe_known").count()
    )
    assert 200_000 <= positive_count < 200_000 * 1.004
