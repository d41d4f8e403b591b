"""Upload baselines and daily anomaly detection for each sender.

A sender's uploads are modelled as a Poisson process whose rate depends on the weekday and hour,
and its file sizes as log-normal. Each sender's weekly and daily seasonality is shrunk towards the
global pattern, so that noise does not dominate the baseline of a low-volume sender.

Uploads are aggregated by hour first, so the rows per sender are bounded by the date range.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    expm1,
    get,
    greatest,
    last,
    lit,
    log,
    log1p,
    regexp_replace,
    sequence,
    signum,
    sqrt,
    struct,
    try_divide,
    weekday,
    when,
    zeroifnull,
)

from quayside.functions.numbers import sum_where
from quayside.functions.objects import is_csv, folder_prefix
from quayside.functions.times import to_utc_ntz, utc_date
from quayside.operators.joins import semi_join, anti_join
from quayside.storage.checkpoints import FrameLike, checkpoint, materialize_with_stats

# Number of leading folders in the object name that identify a sender: channel and site.
SENDER_DEPTH = 2
# Weight of the global prior, expressed in weeks or uploads of a sender's own history.
PRIOR_WEEKS = 20
PRIOR_UPLOADS = 50
MIN_HISTORY_UPLOADS = 10
# A deviation of this many standard errors happens by chance about once in a thousand days.
ALERT_THRESHOLD = 3.3
# Keeps a sender whose file sizes barely vary from being flagged over a few bytes.
MIN_LOG_SIZE_SPREAD = 0.1
NON_ALERT_STATUSES = ["normal", "learning"]
SENDER_DAY_KEY = ["sender", "upload_date"]


def hourly_activity(uploads: DataFrame) -> DataFrame:
    """Aggregate CSV upload counts and log-size statistics by sender, UTC date and hour."""
    object_name = regexp_replace("source_file", r"\A[^/]*//[^/]*/", "")
    log_size = log1p("size_bytes")
    return checkpoint(
        uploads.filter(is_csv("source_file"))
        .groupBy(
            folder_prefix(object_name, SENDER_DEPTH).alias("sender"),
            utc_date("published_at").alias("upload_date"),
            F.hour(to_utc_ntz("published_at")).alias("hour"),
        )
        .agg(
            F.count("*").alias("uploads"),
            F.count(log_size).alias("sized"),
            F.sum(log_size).alias("log_sizes"),
            F.sum(log_size**2).alias("squared_log_sizes"),
        )
    )


def fit_baselines(activity: DataFrame) -> DataFrame:
    """Return the expected upload count, hourly profile and file sizes per sender and weekday.

    ``share_by_hour[h]`` is the cumulative share of a day's uploads at the end of hour ``h``. Days
    flagged by an initial fit are excluded from a refit, so that outages do not lower the baseline.
    """
    date_spine = checkpoint(_build_date_spine(activity))
    flagged = _score_days(date_spine, _estimate_baselines(date_spine, activity)).filter(
        ~col("verdict").isin(NON_ALERT_STATUSES)
    )
    anomalies = materialize_with_stats(flagged.select(*SENDER_DAY_KEY))
    return _estimate_baselines(date_spine, activity, anomalies)


def detect_daily_anomalies(activity: DataFrame, baselines: DataFrame) -> DataFrame:
    """Compare observed and expected activity for each sender and day since its first upload.

    The ``verdict`` is ``missing`` after too long without uploads, otherwise ``few_files``,
    ``many_files``, ``small_files``, ``large_files`` or ``normal``. It is ``learning`` while the
    sender has too little history. Both scores are in standard errors.
    """
    return _score_days(_build_date_spine(activity), baselines)


def _estimate_baselines(
    date_spine: DataFrame, activity: DataFrame, anomalies: FrameLike | None = None
) -> DataFrame:
    uploads = col("uploads")
    days = date_spine.withColumn("days", lit(1))
    if anomalies is not None:
        # Keep anomalous days with zero weight, so that their weekday still gets a rate.
        zero_weight_days = semi_join(days, anomalies, SENDER_DAY_KEY).withColumns(
            {"days": lit(0), "uploads": lit(0)}
        )
        days = anti_join(days, anomalies, SENDER_DAY_KEY).unionByName(zero_weight_days)
        activity = anti_join(activity, anomalies, SENDER_DAY_KEY)
    sums = (F.sum(name).alias(name) for name in ("uploads", "days"))
    weekday_totals = checkpoint(days.groupBy("sender", "weekday").agg(*sums))
    rate = zeroifnull(try_divide(F.sum(uploads), F.sum("days")))
    global_rates = weekday_totals.groupBy("weekday").agg(rate.alias("common_rate"))
    sender_window = Window.partitionBy("sender")
    expected_at_global_rate = F.sum(col("days") * col("common_rate")).over(
        sender_window
    )
    sender_scale = zeroifnull(
        try_divide(F.sum(uploads).over(sender_window), expected_at_global_rate)
    )
    smoothed_rate = (uploads + PRIOR_WEEKS * sender_scale * col("common_rate")) / (
        col("days") + PRIOR_WEEKS
    )
    return (
        weekday_totals.join(broadcast(global_rates), "weekday")
        .select("sender", "weekday", smoothed_rate.alias("usual_uploads"))
        .join(_build_sender_profiles(activity), "sender")
    )


def _score_days(date_spine: DataFrame, baselines: DataFrame) -> DataFrame:
    uploads = col("uploads")
    expected = col("expected_uploads")
    days = date_spine.join(baselines, ["sender", "weekday"], "left")
    days = days.withColumn(
        "expected_uploads", _expected_uploads_by_hour(col("hours_seen"))
    )

    running_window = Window.partitionBy("sender").orderBy("upload_date")
    cumulative_expected = F.sum(expected).over(running_window)
    days = days.withColumns(
        {
            "due": cumulative_expected,
            "due_at_last_upload": cumulative_expected
            - expected
            + _expected_uploads_by_hour(col("last_hour")),
        }
    )
    # Score a day with no uploads against all uploads expected since the last one, not just its own.
    expected_since_last_upload = col("due") - last(
        "due_at_last_upload", ignorenulls=True
    ).over(running_window)
    mean_log_size = try_divide("log_sizes", "sized")
    size_deviation = (mean_log_size - col("log_size_mean")) / col("log_size_spread")
    days = days.withColumns(
        {
            "count_score": _poisson_score(
                uploads,
                when(uploads > 0, expected).otherwise(expected_since_last_upload),
            ),
            "size_score": size_deviation * sqrt("sized"),
        }
    )

    count_score = col("count_score")
    size_score = col("size_score")
    status = (
        when(zeroifnull("history") < MIN_HISTORY_UPLOADS, "learning")
        .when((count_score < -ALERT_THRESHOLD) & (uploads == 0), "missing")
        .when(count_score < -ALERT_THRESHOLD, "few_files")
        .when(count_score > ALERT_THRESHOLD, "many_files")
        .when(size_score < -ALERT_THRESHOLD, "small_files")
        .when(size_score > ALERT_THRESHOLD, "large_files")
        .otherwise("normal")
    )
    return days.select(
        "sender",
        "upload_date",
        status.alias("verdict"),
        uploads,
        F.round(expected, 2).alias("expected_uploads"),
        F.round(count_score, 2).alias("count_score"),
        F.round(expm1(mean_log_size)).alias("typical_bytes"),
        F.round(expm1("log_size_mean")).alias("expected_bytes"),
        F.round(size_score, 2).alias("size_score"),
    )


def _build_date_spine(activity: DataFrame) -> DataFrame:
    """Return one row per sender and day, including days with no uploads.

    Each sender's range runs from its first upload to the latest upload of any sender.
    """
    latest = activity.agg(F.max(struct("upload_date", "hour"))).first()[0] or (
        None,
        None,
    )
    last_day = lit(latest[0]).cast("date")
    last_hour = lit(latest[1])
    days = activity.groupBy("sender").agg(F.min("upload_date").alias("first_day"))
    days = days.select(
        "sender", explode(sequence("first_day", last_day)).alias("upload_date")
    )
    daily_activity = activity.groupBy("sender", "upload_date").agg(
        *(F.sum(name).alias(name) for name in ("uploads", "sized", "log_sizes")),
        F.max("hour").alias("last_hour"),
    )
    return days.join(daily_activity, ["sender", "upload_date"], "left").withColumns(
        {
            "uploads": zeroifnull("uploads"),
            "weekday": weekday("upload_date"),
            "hours_seen": when(col("upload_date") == last_day, last_hour).otherwise(23),
        }
    )


def _build_sender_profiles(activity: DataFrame) -> DataFrame:
    """Return each sender's total uploads, cumulative hourly shares and file size statistics."""
    total_uploads = F.sum("uploads")
    cumulative_counts = [
        sum_where(col("hour") <= hour, "uploads") for hour in range(24)
    ]
    global_shares = activity.agg(
        *(count / total_uploads for count in cumulative_counts)
    ).first()
    shares = [
        (count + PRIOR_UPLOADS * lit(global_share)) / (total_uploads + PRIOR_UPLOADS)
        for count, global_share in zip(cumulative_counts, global_shares)
    ]
    mean = try_divide(F.sum("log_sizes"), F.sum("sized"))
    variance = try_divide(F.sum("squared_log_sizes"), F.sum("sized")) - mean**2
    return activity.groupBy("sender").agg(
        total_uploads.alias("history"),
        array(*shares).alias("share_by_hour"),
        mean.alias("log_size_mean"),
        sqrt(greatest(variance, lit(MIN_LOG_SIZE_SPREAD**2))).alias("log_size_spread"),
    )


def _expected_uploads_by_hour(hour: Column) -> Column:
    return col("usual_uploads") * get("share_by_hour", hour)


def _poisson_score(observed: Column, expected: Column) -> Column:
    """Return the Poisson deviance residual, which is approximately normal even for small counts."""
    expected = greatest(expected, lit(1e-3))
    log_term = when(observed > 0, observed * log(observed / expected)).otherwise(0)
    return signum(observed - expected) * sqrt(2 * F.abs(log_term - observed + expected))
