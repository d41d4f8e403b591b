"""Predict the probability that a file fails validation from its arrival event.

The model is a scorecard: each feature of the event shifts the log-odds of failure by a learned
weight. It is trained in one aggregation and stored as a human-readable table.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    exp,
    length,
    lit,
    log,
    try_divide,
    when,
    zeroifnull,
)

from quayside.functions.objects import folder_prefix
from quayside.functions.text import or_unknown
from quayside.operators.joins import join_lookup
from quayside.operators.running import with_running_aggregates, total

# Smoothing pseudo-counts: the number of files at the base failure rate added to each feature
# value. Senders vary widely, so their prior is weak; the other features need much more evidence.
PRIOR_FILES = {"sender": 5, "content_type": 200, "size_digits": 100}


def train(labelled: DataFrame) -> DataFrame:
    """Learn a ``weight`` per ``trait`` and ``value`` from arrivals with a boolean ``failed`` label.

    The row whose ``trait`` is ``base`` holds the intercept: the prior log-odds of failure.
    """
    features = {"base": lit(""), **_feature_columns()}
    counts = (
        labelled.select(
            "failed", *(value.alias(feature) for feature, value in features.items())
        )
        .unpivot("failed", list(features), "trait", "value")
        .groupBy("trait", "value")
        .agg(count("*").alias("files"), count_if("failed").alias("failures"))
    )
    base_rate = lit(
        labelled.agg((count_if("failed") + 1) / (count("*") + 2)).first()[0]
    )
    weight = when(col("trait") == "base", _log_odds(base_rate))
    for feature, prior in PRIOR_FILES.items():
        smoothed_rate = (col("failures") + prior * base_rate) / (col("files") + prior)
        weight = weight.when(
            col("trait") == feature, _log_odds(smoothed_rate) - _log_odds(base_rate)
        )
    return counts.withColumn("weight", weight)


def with_risk(arrivals: DataFrame, scorecard: DataFrame) -> DataFrame:
    """Add the failure probability as ``risk``. Feature values unseen in training have zero weight."""
    intercept = scorecard.filter(col("trait") == "base").select("weight").scalar()
    scored = arrivals.withColumn("_score", zeroifnull(intercept))
    for feature, value in _feature_columns().items():
        weights = scorecard.filter(col("trait") == feature).selectExpr(
            "value AS _value", "weight"
        )
        scored = join_lookup(
            scored.withColumn("_value", value), weights, ["_value"], "left"
        )
        score = col("_score") + zeroifnull("weight")
        scored = scored.withColumn("_score", score).drop("weight")
    return scored.select(
        *arrivals.columns, (1 / (1 + exp(-col("_score")))).alias("risk")
    )


def evaluate(scored: DataFrame) -> DataFrame:
    """Return one row with the ROC AUC and Brier score of ``risk`` as a predictor of ``failed``."""
    risk = col("risk")
    failing = col("failing")
    passing = col("passing")
    counts_by_risk = scored.groupBy("risk").agg(
        count_if("failed").alias("failing"), count_if(~col("failed")).alias("passing")
    )
    ranked = with_running_aggregates(
        counts_by_risk, [], ["risk"], before={"passing_below": total(passing)}
    )
    concordant_pairs = F.sum(failing * (col("passing_below") + passing / 2))
    squared_errors = F.sum(failing * (1 - risk) ** 2 + passing * risk**2)
    return ranked.agg(
        F.sum(failing).alias("failing"),
        F.sum(passing).alias("passing"),
        try_divide(
            concordant_pairs, F.sum(failing).cast("double") * F.sum(passing)
        ).alias("auc"),
        try_divide(squared_errors, F.sum(failing + passing)).alias("brier_score"),
    )


def _feature_columns() -> dict[str, Column]:
    return {
        "sender": folder_prefix("object_name", 1),
        "content_type": or_unknown(col("content_type")),
        "size_digits": or_unknown(length(col("size_bytes").cast("string"))),
    }


def _log_odds(rate: Column) -> Column:
    return log(rate / (1 - rate))
