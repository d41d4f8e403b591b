"""Low-cost audits of large tables, using fixed-size sketches that merge before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    when,
    xxhash64,
    zeroifnull,
)

from quayside.functions.numbers import is_finite
from quayside.functions.text import or_unknown
from quayside.functions.times import utc_date

# Maps each metric name to the column whose distinct count is estimated.
DISTINCT_COUNT_COLUMNS = {
    "files": "source_file",
    "orders": "order_id",
    "customers": "customer_email",
}
# 2**14 registers give a standard error of 0.8% in about 8 KB.
HLL_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}


def build_daily_sketches(table: DataFrame) -> DataFrame:
    """Return the row count and a HyperLogLog sketch of each counted column per UTC load date."""
    # Values are hashed first because the sketch would ignore empty strings.
    hashes = {
        n: when(col(c).isNotNull(), xxhash64(c))
        for n, c in DISTINCT_COUNT_COLUMNS.items()
    }
    return table.groupBy(or_unknown(utc_date("loaded_at")).alias("load_day")).agg(
        count("*").alias("total_rows"),
        *(
            hll_sketch_agg(value, HLL_BITS).alias(name)
            for name, value in hashes.items()
        ),
    )


def estimate_daily_counts(sketches: DataFrame) -> DataFrame:
    """Return each day's row count and approximate distinct counts."""
    estimates = [
        hll_sketch_estimate(name).alias(f"approx_{name}")
        for name in DISTINCT_COUNT_COLUMNS
    ]
    return sketches.select("load_day", "total_rows", *estimates)


def merge_daily_sketches(sketches: DataFrame, label: str) -> DataFrame:
    """Merge daily sketches into one row, with ``label`` as its ``load_day``."""
    return sketches.agg(
        lit(label).alias("load_day"),
        zeroifnull(F.sum("total_rows")).alias("total_rows"),
        *(hll_union_agg(name).alias(name) for name in DISTINCT_COUNT_COLUMNS),
    )


def approx_quantiles(column: str) -> list[Column]:
    """Return ``p50``, ``p95`` and ``p99`` aggregates from one sketch, without interpolation."""
    estimates = percentile_approx(column, list(QUANTILES.values()), QUANTILE_ACCURACY)
    return [estimates[index].alias(name) for index, name in enumerate(QUANTILES)]


def estimate_price_quantiles(table: DataFrame) -> DataFrame:
    """Return the count, exact range and approximate quantiles of finite prices per region."""
    return (
        table.filter(is_finite("unit_price"))
        .groupBy("region")
        .agg(
            count("*").alias("priced_rows"),
            F.min("unit_price").alias("min_price"),
            *approx_quantiles("unit_price"),
            F.max("unit_price").alias("max_price"),
        )
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_support: float = 0.01
) -> DataFrame:
    """Find and count the string values that occur in at least ``min_support`` of the rows.

    A frequent-items sketch yields at most ``2 / min_support`` candidates per column, with no false
    negatives. Only those are counted, so the full set of distinct values is never shuffled.
    """
    candidates = df.freqItems(list(columns), min_support / 2).first()
    candidate_cols = [
        when(col(name).isin(values), col(name)).alias(name)
        for name, values in zip(columns, candidates)
    ]
    return (
        df.select(*candidate_cols)
        .unpivot([], list(columns), "column_name", "column_value")
        .filter(col("column_value").isNotNull())
        .groupBy("column_name", "column_value")
        .agg(count("*").alias("approx_rows"))
        .filter(col("approx_rows") / df.agg(count("*")).scalar() >= min_support)
    )
