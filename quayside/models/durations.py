"""Linear regression of load duration on a file's row count."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    lit,
    regr_intercept,
    regr_slope,
    sqrt,
    try_divide,
    when,
)

from quayside.functions.times import seconds_between
from quayside.operators.logs import TIME_LIMIT_SECONDS
from quayside.storage.checkpoints import materialize_with_stats


def fit_duration_model(
    runs: DataFrame, limit_seconds: float = TIME_LIMIT_SECONDS
) -> DataFrame:
    """Fit a least-squares regression of duration in seconds on the staged row count.

    Return one row with the coefficients, the RMSE and the predicted row count at the time limit.
    The RMSE is computed from the residuals in a second pass. Deriving it from the first pass's
    sums would lose most of its precision when the fit is close.
    """
    rows_staged = col("rows_staged")
    seconds = col("seconds")
    has_variance = F.min(rows_staged) < F.max(rows_staged)
    samples = materialize_with_stats(
        runs.filter(rows_staged.isNotNull()).select(
            rows_staged, seconds_between("started_at", "ended_at").alias("seconds")
        ),
        base=when(has_variance, regr_intercept(seconds, rows_staged)),
        slope=when(has_variance, regr_slope(seconds, rows_staged)),
    )
    intercept, slope = (
        lit(samples.figures[name]).cast("double") for name in ("base", "slope")
    )
    return samples.rows.agg(
        count("*").alias("runs"),
        intercept.alias("base_seconds"),
        slope.alias("seconds_per_row"),
        sqrt(avg((seconds - intercept - slope * rows_staged) ** 2)).alias(
            "rmse_seconds"
        ),
        when(slope > 0, try_divide(limit_seconds - intercept, slope)).alias(
            "rows_at_limit"
        ),
    )
