"""Maintain totals incrementally from a table's changes instead of recomputing them.

Rows carry a ``weight``: 1 for an added row and -1 for a removed row. All sums use integers or
decimals, so incremental totals match a full recomputation exactly.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, zeroifnull

DAILY_GROUP = ["order_date", "region"]
# Prices of this magnitude or more are treated as invalid and excluded from revenue.
PRICE_LIMIT = 1e12


def compute_weighted_totals(
    df: DataFrame, group_cols: Sequence[str], **measures: Column
) -> DataFrame:
    """Return weighted ``row_count`` and measure sums per group. ``weight`` defaults to 1."""
    weight = col("weight") if "weight" in df.columns else lit(1)
    sums = {
        name: F.sum(when(weight > 0, x).otherwise(-x)) for name, x in measures.items()
    }
    return df.groupBy(*group_cols).agg(
        F.sum(weight).alias("row_count"),
        *(zeroifnull(s).alias(n) for n, s in sums.items())
    )


def compute_daily_totals(orders: DataFrame) -> DataFrame:
    """Sum rows, units and revenue per order date and region, with prices rounded to cents."""
    price = when(F.abs("unit_price") < PRICE_LIMIT, col("unit_price")).cast(
        "decimal(15,2)"
    )
    return compute_weighted_totals(
        orders,
        DAILY_GROUP,
        units=col("quantity").cast("decimal(28,0)"),
        revenue=col("quantity").cast("decimal(19,0)") * price,
    )


def update_totals(
    totals: DataFrame, deltas: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Apply ``deltas`` to the totals and drop the groups that have no rows left."""
    sums = [
        F.sum(name).alias(name) for name in totals.columns if name not in group_cols
    ]
    return (
        totals.unionByName(deltas)
        .groupBy(*group_cols)
        .agg(*sums)
        .filter("row_count > 0")
    )
