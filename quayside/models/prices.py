"""Median prices per product and price outlier detection for incoming rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, when

from quayside.functions.numbers import ceil_div, is_finite
from quayside.operators.running import with_running_aggregates, total

MIN_PRICED_ROWS = 5
OUTLIER_FACTOR = 10


def compute_median_prices(df: DataFrame) -> DataFrame:
    """Return the exact lower median of each product's positive prices as ``usual_price``.

    Products with fewer than ``MIN_PRICED_ROWS`` such prices are omitted. The median is derived from
    running counts of the distinct prices, so no single task holds all prices of a popular product.
    """
    price = col("unit_price")
    frequency = col("copies")
    counts = (
        df.filter(col("product_name").isNotNull() & (price > 0) & is_finite(price))
        .groupBy("product_name", "unit_price")
        .agg(count("*").alias("copies"))
    )
    ranked = with_running_aggregates(
        counts,
        ["product_name"],
        ["unit_price"],
        before={"cheaper": total(frequency)},
        after={"dearer": total(frequency)},
    )
    count_below = col("cheaper")
    priced_rows = count_below + frequency + col("dearer")
    is_median = ceil_div(priced_rows, 2).between(
        count_below + 1, count_below + frequency
    )
    return ranked.filter((priced_rows >= MIN_PRICED_ROWS) & is_median).select(
        "product_name", price.alias("usual_price"), priced_rows.alias("priced_rows")
    )


def find_price_outliers(df: DataFrame, median_prices: DataFrame) -> DataFrame:
    """Return the rows priced far above or below their product's median, with the ``direction``."""
    price = col("unit_price")
    median_price = col("usual_price")
    direction = when(price > OUTLIER_FACTOR * median_price, "high").when(
        OUTLIER_FACTOR * price < median_price, "low"
    )
    return (
        df.filter(is_finite(price))
        .join(median_prices.select("product_name", "usual_price"), "product_name")
        .withColumn("direction", direction)
        .filter(col("direction").isNotNull())
    )
