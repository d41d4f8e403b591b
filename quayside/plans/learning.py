"""Jobs that train models on historical loads, then store and apply them."""

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quayside.models import durations, failure_risk, prices, rhythms
from quayside.operators.logs import get_successful_runs
from quayside.operators.validation import validate_files
from quayside.plans.common import read_arrivals_and_lines, read_target_and_loads
from quayside.plans.operations import RUNS_CTE
from quayside.sources.inputs import read_input
from quayside.sources.notices import finished_uploads
from quayside.storage.checkpoints import checkpoint
from quayside.storage.dataset import Dataset

log = logging.getLogger(__name__)

DEFAULT_TRAINING_END = datetime(2026, 5, 10, tzinfo=UTC)


def upload_failure_risk(
    spark: SparkSession, sf_dir: str, training_end: datetime = DEFAULT_TRAINING_END
) -> DataFrame:
    """Train a validation failure model and score later arrivals using only event metadata.

    Stores the scorecard and its evaluation metrics on those held-out arrivals.
    """
    arrivals, lines = read_arrivals_and_lines(spark, sf_dir)
    failed = (~col("accepted")).alias("failed")
    labelled = checkpoint(
        validate_files(arrivals, lines).select(*arrivals.columns, failed)
    )
    is_train = col("arrived_at") < training_end

    dataset = Dataset.new(spark, "models")
    scorecard = dataset.store(
        "failure_scorecard", failure_risk.train(labelled.filter(is_train))
    )
    scored = checkpoint(failure_risk.with_risk(labelled.filter(~is_train), scorecard))
    metrics = dataset.store("failure_scorecard_quality", failure_risk.evaluate(scored))
    log.info(
        "failure risk on arrivals from %s: %s", training_end, metrics.first().asDict()
    )
    return scored.select("arrival_seq", "risk")


def load_duration_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Regress load duration on row count and estimate how many rows fit in the loader's timeout."""
    return durations.fit_duration_model(
        get_successful_runs(read_input(spark, sf_dir, "loader_logs"))
    )


LOAD_DURATION_MODEL_SQL = f"""
WITH {RUNS_CTE},
points AS (
    SELECT rows_staged AS x, (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS y
    FROM runs WHERE status = 'loaded' AND rows_staged IS NOT NULL),
line AS (
    SELECT count(*) AS runs, if(min(x) < max(x), regr_intercept(y, x), NULL) AS base_seconds,
           if(min(x) < max(x), regr_slope(y, x), NULL) AS seconds_per_row
    FROM points)
SELECT *, (SELECT sqrt(avg((y - base_seconds - seconds_per_row * x) ^ 2)) FROM points)
           AS rmse_seconds,
       if(seconds_per_row > 0, (120 - base_seconds) / seconds_per_row, NULL) AS rows_at_limit
FROM line"""


def unit_price_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store each product's median price and flag staged prices more than 10x above or below it."""
    target, staged = read_target_and_loads(spark, sf_dir)
    medians = Dataset.new(spark, "models").store(
        "usual_prices", prices.compute_median_prices(target)
    )
    return prices.find_price_outliers(staged, medians).select(
        "load_seq",
        "row_no",
        "order_id",
        "product_name",
        "unit_price",
        "usual_price",
        "direction",
    )


UNIT_PRICE_OUTLIERS_SQL = """
WITH usual AS (
    SELECT product_name, list(unit_price ORDER BY unit_price)[(count(*) + 1) // 2] AS usual_price
    FROM target_orders WHERE isfinite(unit_price) AND unit_price > 0
    GROUP BY product_name HAVING count(*) >= 5)
SELECT load_seq, row_no, order_id, product_name, unit_price, usual_price,
       if(unit_price > usual_price, 'high', 'low') AS direction
FROM staged_orders JOIN usual USING (product_name)
WHERE isfinite(unit_price) AND (unit_price > 10 * usual_price OR 10 * unit_price < usual_price)"""


def feed_volume_anomalies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store each sender's upload baseline and flag days with missing, low or high volume."""
    uploads = finished_uploads(read_input(spark, sf_dir, "bucket_notices"))
    activity = rhythms.hourly_activity(uploads)
    baselines = Dataset.new(spark, "models").store(
        "sender_rhythms", rhythms.fit_baselines(activity)
    )
    return rhythms.detect_daily_anomalies(activity, baselines)
