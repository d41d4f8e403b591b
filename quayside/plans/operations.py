"""Jobs that monitor the service using bucket notifications and loader logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_distinct

from quayside.functions.times import utc_date
from quayside.operators import logs
from quayside.sources.inputs import read_input, read_inputs
from quayside.sources.notices import (
    UPLOAD_FINISHED,
    WATCHED_BUCKET,
    decode_notices,
    finished_uploads,
)

RUNS_CTE = r"""
runs AS (
    SELECT execution_id,
           arg_min(message[10:], entry_id) FILTER (message LIKE 'received %') AS source_file,
           CASE WHEN bool_or(message LIKE 'merged %') THEN 'loaded'
                WHEN bool_or(message LIKE 'merge failed%') THEN 'merge_failed'
                WHEN bool_or(message LIKE 'load failed%') THEN 'load_failed'
                WHEN bool_or(message LIKE 'timed out%') THEN 'timed_out'
                WHEN bool_or(message LIKE 'skipped%') THEN 'skipped' ELSE 'unknown' END AS status,
           arg_min(message[8:-6], entry_id)
               FILTER (regexp_full_match(message, 'staged \d{1,12} rows'))::BIGINT
               AS rows_staged,
           min(logged_at) AS started_at, max(logged_at) AS ended_at
    FROM loader_logs WHERE execution_id IS NOT NULL GROUP BY execution_id)"""

NOTICE_CTES = f"""
documents AS MATERIALIZED (
    SELECT DISTINCT notice_id, published_at, if(json_valid(payload), payload, 'null') AS body
    FROM bucket_notices),
triaged AS (
    SELECT *, body->>'$.data.bucket' AS bucket, body->>'$.data.name' AS name,
           CASE WHEN json_type(body) <> 'OBJECT' THEN 'unreadable'
                WHEN (body->>'type') IS DISTINCT FROM '{UPLOAD_FINISHED}' THEN 'other_type'
                WHEN bucket IS NULL OR name IS NULL THEN 'incomplete'
                WHEN bucket <> '{WATCHED_BUCKET}' THEN 'other_bucket'
                WHEN lower(right(name, 4)) <> '.csv' THEN 'not_csv' ELSE 'csv' END AS verdict
    FROM documents),
uploads AS (
    SELECT *, 'gs://' || bucket || '/' || name AS source_file
    FROM triaged WHERE verdict IN ('csv', 'not_csv'))"""


def recent_loads(spark: SparkSession, sf_dir: str, count: int = 30) -> DataFrame:
    """Return the latest loader log entries, newest first."""
    return logs.get_latest_entries(read_input(spark, sf_dir, "loader_logs"), count)


RECENT_LOADS_SQL = """
SELECT entry_id, row_number() OVER (ORDER BY logged_at DESC, entry_id DESC)::INT AS recency,
       logged_at, execution_id, severity, message
FROM (SELECT DISTINCT * FROM loader_logs) QUALIFY recency <= 30"""


def loader_executions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate the log into one row per run: file, status, row count, start and end times."""
    return logs.summarize_runs(read_input(spark, sf_dir, "loader_logs"))


LOADER_EXECUTIONS_SQL = f"WITH {RUNS_CTE} SELECT * FROM runs"


def notice_triage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count daily storage events by whether they reach the loader or why they are filtered out."""
    return (
        decode_notices(read_input(spark, sf_dir, "bucket_notices"))
        .groupBy(utc_date("published_at").alias("notice_date"), "verdict")
        .agg(count_distinct("notice_id").alias("notices"))
    )


NOTICE_TRIAGE_SQL = f"""
WITH {NOTICE_CTES}
SELECT timezone('UTC', published_at)::DATE AS notice_date, verdict, count(*) AS notices
FROM triaged GROUP BY ALL"""


def unprocessed_uploads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find uploads that never triggered the loader."""
    return logs.find_unprocessed_uploads(*_read_uploads_and_milestones(spark, sf_dir))


UNPROCESSED_UPLOADS_SQL = f"""
WITH {NOTICE_CTES}
SELECT notice_id, source_file, published_at, verdict = 'csv' AS is_csv FROM uploads
WHERE NOT EXISTS (
    FROM loader_logs WHERE message = 'received ' || source_file AND logged_at >= published_at)"""


def upload_latency_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate daily quantiles of the latency from upload event to merge, in seconds."""
    return logs.summarize_daily_latencies(*_read_uploads_and_milestones(spark, sf_dir))


# Exact per-upload latencies, used to validate the approximate quantiles.
UPLOAD_LATENCIES_SQL = f"""
WITH {NOTICE_CTES}
SELECT timezone('UTC', published_at)::DATE AS upload_date,
       (epoch_us(min(logged_at)) - epoch_us(published_at)) / 1e6 AS seconds
FROM uploads JOIN loader_logs ON message = 'merged ' || source_file AND logged_at >= published_at
GROUP BY notice_id, published_at"""


def lineage_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile logged row counts with target table row counts for each source file."""
    return logs.reconcile_lineage(
        *read_inputs(spark, sf_dir, "loader_logs", "target_orders")
    )


LINEAGE_RECONCILIATION_SQL = f"""
WITH {RUNS_CTE},
logged AS (
    SELECT source_file, count(*) AS n, sum(rows_staged)::BIGINT AS total
    FROM runs WHERE status = 'loaded' GROUP BY ALL),
owned AS (SELECT source_file, count(*) AS kept FROM target_orders GROUP BY ALL)
SELECT source_file, coalesce(n, 0) AS loads, coalesce(total, 0) AS rows_logged,
       coalesce(kept, 0) AS rows_in_table,
       CASE WHEN loads = 0 THEN 'unlogged' WHEN rows_in_table > rows_logged THEN 'excess'
            WHEN rows_in_table = rows_logged THEN 'intact'
            WHEN rows_in_table = 0 THEN 'replaced' ELSE 'reduced' END AS verdict
FROM logged FULL JOIN owned USING (source_file) WHERE source_file IS NOT NULL"""


def staging_name_collisions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find staging tables shared by multiple runs. The affected files should be reloaded."""
    return logs.find_shared_staging_tables(read_input(spark, sf_dir, "loader_logs"))


STAGING_NAME_COLLISIONS_SQL = f"""
WITH {RUNS_CTE}
SELECT message[14:] AS staging_name, count(DISTINCT execution_id) AS executions,
       min(logged_at) AS first_used_at, list_sort(list_distinct(list(source_file))) AS source_files
FROM loader_logs JOIN runs USING (execution_id)
WHERE message LIKE 'staging into %' GROUP BY ALL HAVING executions > 1"""


def orphan_staging_tables(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find staging tables orphaned by a timeout or a failed cleanup."""
    return logs.find_orphaned_staging_tables(read_input(spark, sf_dir, "loader_logs"))


ORPHAN_STAGING_TABLES_SQL = """
WITH used AS (
    SELECT message[14:] AS staging_name, max(logged_at) AS last_used_at
    FROM loader_logs WHERE message LIKE 'staging into %' GROUP BY ALL)
SELECT *, EXISTS (FROM loader_logs WHERE message = 'could not drop ' || staging_name
                  AND logged_at >= last_used_at) AS drop_failed
FROM used WHERE NOT EXISTS (
    FROM loader_logs WHERE message = 'dropped ' || staging_name AND logged_at >= last_used_at)"""


def _read_uploads_and_milestones(
    spark: SparkSession, sf_dir: str
) -> tuple[DataFrame, DataFrame]:
    notices, log_entries = read_inputs(spark, sf_dir, "bucket_notices", "loader_logs")
    return finished_uploads(notices), logs.extract_milestones(log_entries)
