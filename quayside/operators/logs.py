"""Parse the text logs of past loader runs and reconcile them with uploads and the table.

A log row has ``entry_id``, ``logged_at``, ``execution_id``, ``severity`` and ``message``. An entry
may be delivered twice, but duplicates are never double-counted.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc,
    floor,
    lit,
    min_by,
    nullif,
    regexp_extract,
    row_number,
    sort_array,
    substring_index,
    timestamp_micros,
    unix_micros,
    unix_seconds,
    when,
    zeroifnull,
)

from quayside.functions.objects import is_csv
from quayside.functions.text import after_prefix
from quayside.functions.times import seconds_between, utc_date
from quayside.operators.joins import join_lookup, semi_join
from quayside.operators.running import running_min, with_running_aggregates
from quayside.operators.sketches import approx_quantiles
from quayside.storage.checkpoints import materialize_with_stats

# Message prefixes that are followed by a file URI or a staging table name.
RECEIVED = "received "
MERGED = "merged "
STAGING_INTO = "staging into "
DROPPED = "dropped "
DROP_FAILED = "could not drop "

# Maps message prefixes to run statuses, in order of precedence.
OUTCOMES = {
    MERGED: "loaded",
    "merge failed": "merge_failed",
    "load failed": "load_failed",
    "timed out": "timed_out",
    "skipped": "skipped",
}

TIME_LIMIT_SECONDS = 120
LATENCY_TARGET_SECONDS = 20


def get_latest_entries(logs: DataFrame, limit: int) -> DataFrame:
    """Return the latest ``limit`` entries, ranked by ``recency`` starting at 1."""
    # They fall within the last ``limit`` non-empty minutes, so only those are deduplicated.
    with_minute = logs.withColumn("_minute", floor(unix_seconds("logged_at") / 60))
    latest_minutes = (
        with_minute.select("_minute").distinct().orderBy(desc("_minute")).limit(limit)
    )
    recent = with_minute.join(
        broadcast(latest_minutes), "_minute", "left_semi"
    ).distinct()
    newest_first = [desc("logged_at"), desc("entry_id")]
    recency = row_number().over(Window.orderBy(*newest_first)).alias("recency")
    return (
        recent.orderBy(*newest_first)
        .limit(limit)
        .select("entry_id", recency, "logged_at", "execution_id", "severity", "message")
        .orderBy("recency")
    )


def summarize_runs(logs: DataFrame) -> DataFrame:
    """Return each loader run's source file, status, staged row count, and start and end times."""
    message = col("message")
    row_count = regexp_extract(message, r"\Astaged (\d{1,12}) rows\z", 1)
    rows_staged = nullif(row_count, lit("")).cast("bigint")
    statuses = [
        when(bool_or(message.startswith(prefix)), status)
        for prefix, status in OUTCOMES.items()
    ]
    return (
        logs.filter(col("execution_id").isNotNull())
        .groupBy("execution_id")
        .agg(
            _first_logged(after_prefix(message, RECEIVED)).alias("source_file"),
            coalesce(*statuses, lit("unknown")).alias("status"),
            _first_logged(rows_staged).alias("rows_staged"),
            F.min("logged_at").alias("started_at"),
            F.max("logged_at").alias("ended_at"),
        )
    )


def get_successful_runs(logs: DataFrame) -> DataFrame:
    """Return the runs that merged their file."""
    return summarize_runs(logs).filter(col("status") == "loaded")


def reconcile_lineage(logs: DataFrame, table: DataFrame) -> DataFrame:
    """Compare each source file's logged row count with its row count in the table."""
    rows_logged = col("rows_logged")
    rows_in_table = col("rows_in_table")
    verdict = (
        when(col("loads") == 0, "unlogged")
        .when(rows_in_table > rows_logged, "excess")
        .when(rows_in_table == rows_logged, "intact")
        .when(rows_in_table == 0, "replaced")
        .otherwise("reduced")
    )
    return (
        get_successful_runs(logs)
        .unionByName(table.select("source_file"), allowMissingColumns=True)
        .filter(col("source_file").isNotNull())
        .groupBy("source_file")
        .agg(
            count("execution_id").alias("loads"),
            zeroifnull(F.sum("rows_staged")).alias("rows_logged"),
            count_if(col("execution_id").isNull()).alias("rows_in_table"),
        )
        .withColumn("verdict", verdict)
    )


def find_shared_staging_tables(logs: DataFrame) -> DataFrame:
    """Return staging tables used by multiple runs, with the files that may have been mixed up."""
    staging_usage = (
        logs.select("execution_id", "logged_at", after_prefix("message", STAGING_INTO))
        .toDF("execution_id", "logged_at", "staging_name")
        .dropna()
        .groupBy("staging_name", "execution_id")
        .agg(F.min("logged_at").alias("logged_at"))
    )
    return (
        join_lookup(
            staging_usage,
            summarize_runs(logs).select("execution_id", "source_file"),
            ["execution_id"],
        )
        .groupBy("staging_name")
        .agg(
            count("*").alias("executions"),
            F.min("logged_at").alias("first_used_at"),
            sort_array(collect_set("source_file")).alias("source_files"),
        )
        .filter("executions > 1")
    )


def find_orphaned_staging_tables(logs: DataFrame) -> DataFrame:
    """Return staging tables that were not dropped after their last use."""
    event_prefixes = {
        "last_used_at": STAGING_INTO,
        "dropped_at": DROPPED,
        "failed_at": DROP_FAILED,
    }
    staging_name = coalesce(
        *(after_prefix("message", prefix) for prefix in event_prefixes.values())
    )
    last_event_times = [
        F.max(when(col("message").startswith(prefix), col("logged_at"))).alias(event)
        for event, prefix in event_prefixes.items()
    ]

    def occurred_since_last_use(event: str) -> Column:
        return coalesce(col(event) >= col("last_used_at"), lit(False))

    return (
        logs.filter(staging_name.isNotNull())
        .groupBy(staging_name.alias("staging_name"))
        .agg(*last_event_times)
        .filter(
            col("last_used_at").isNotNull() & ~occurred_since_last_use("dropped_at")
        )
        .select(
            "staging_name",
            "last_used_at",
            occurred_since_last_use("failed_at").alias("drop_failed"),
        )
    )


def extract_milestones(logs: DataFrame) -> DataFrame:
    """Extract the timestamped ``received`` and ``merged`` milestones of each ``source_file``."""
    source_file = coalesce(
        after_prefix("message", RECEIVED), after_prefix("message", MERGED)
    )
    return logs.filter(source_file.isNotNull()).select(
        source_file.alias("source_file"),
        substring_index("message", " ", 1).alias("milestone"),
        "logged_at",
    )


def find_unprocessed_uploads(uploads: DataFrame, milestones: DataFrame) -> DataFrame:
    """Return uploads the loader has not received since their notification was published."""
    last_received = (
        milestones.filter(col("milestone") == "received")
        .groupBy("source_file")
        .agg(F.max("logged_at").alias("received_at"))
    )
    return (
        join_lookup(uploads, last_received, ["source_file"], "left")
        .filter(
            col("received_at").isNull() | (col("received_at") < col("published_at"))
        )
        .select(
            "notice_id",
            "source_file",
            "published_at",
            is_csv("source_file").alias("is_csv"),
        )
    )


def compute_upload_latencies(uploads: DataFrame, milestones: DataFrame) -> DataFrame:
    """Return the seconds from each upload to its next ``received`` and ``merged`` entries, or null.

    This is an as-of join. Uploads and milestones share one timeline per file, so a frequently
    reused file name does not produce a cross product of its uploads and log entries.
    """
    notifications = materialize_with_stats(
        uploads.selectExpr("source_file", "published_at AS time", "notice_id"),
        first=unix_micros(F.min("time")),
    )
    start_time = timestamp_micros(lit(notifications.figures["first"]).cast("bigint"))
    entries = semi_join(
        milestones.filter(col("logged_at") >= start_time),
        notifications,
        ["source_file"],
    )
    entries = entries.distinct().withColumnRenamed("logged_at", "time")
    next_times = {
        name: running_min(when(col("milestone") == name, col("time")))
        for name in ("received", "merged")
    }
    # A notification has a null milestone, so it sorts before log entries with the same timestamp.
    timeline = with_running_aggregates(
        notifications.rows.unionByName(entries, allowMissingColumns=True),
        ["source_file"],
        ["time", "milestone", "notice_id"],
        after=next_times,
    )
    return timeline.filter(col("milestone").isNull()).select(
        "notice_id",
        "source_file",
        col("time").alias("published_at"),
        *(seconds_between("time", name).alias(name) for name in next_times),
    )


def find_overdue_uploads(uploads: DataFrame, milestones: DataFrame) -> DataFrame:
    """Return CSV uploads not merged within the time limit, and whether a run ``started`` in time."""

    def is_within_time_limit(milestone: str) -> Column:
        return coalesce(col(milestone) <= TIME_LIMIT_SECONDS, lit(False))

    return (
        compute_upload_latencies(uploads.filter(is_csv("source_file")), milestones)
        .filter(~is_within_time_limit("merged"))
        .select(
            "notice_id",
            "source_file",
            "published_at",
            is_within_time_limit("received").alias("started"),
        )
    )


def summarize_daily_latencies(uploads: DataFrame, milestones: DataFrame) -> DataFrame:
    """Summarize merged uploads per UTC day: count, count within target, and latency quantiles."""
    return (
        compute_upload_latencies(
            uploads, milestones.filter(col("milestone") == "merged")
        )
        .filter(col("merged").isNotNull())
        .groupBy(utc_date("published_at").alias("upload_date"))
        .agg(
            count("*").alias("uploads"),
            count_if(col("merged") <= LATENCY_TARGET_SECONDS).alias(
                f"within_{LATENCY_TARGET_SECONDS}s"
            ),
            *approx_quantiles("merged"),
        )
    )


def _first_logged(value: Column) -> Column:
    """Return an aggregate that selects the first non-null value by ``entry_id``."""
    return min_by(value, when(value.isNotNull(), col("entry_id")))
