"""Jobs that track the history and lineage of loads, orders and uploads."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from quayside.feed import ORDERS
from quayside.loading.upkeep import rebuild_without
from quayside.operators import history
from quayside.operators.backlog import Backlog
from quayside.operators.similarity import find_similar_uploads
from quayside.operators.timeline import build_audit_timeline
from quayside.operators.uploads import find_duplicate_uploads, group_related_uploads
from quayside.plans.common import ORDER_TABLE, read_target_and_loads
from quayside.plans.merging import (
    BACKLOG_CTES,
    COMPONENT_CTES,
    STAGED_CTES,
    TABLE_COLUMNS,
    VALUE_COLUMNS,
)
from quayside.sources.inputs import read_input, read_inputs
from quayside.storage.dataset import Dataset

DEFAULT_MOMENT = datetime(2026, 5, 8, tzinfo=UTC)
DEFAULT_WITHDRAWN_FOLDER = "gs://order-drop-example/partners/"

_DATA_LINES_CTES = r"""
data_lines AS (
    SELECT upload_id, line_no, regexp_replace(line_text, '\r$', '') AS content
    FROM upload_lines WHERE line_no > 1 AND content <> ''),
texts AS (SELECT upload_id, list(content ORDER BY line_no) AS text FROM data_lines GROUP BY ALL)"""


def audit_after_each_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the table's row count, source file count and load time range after each load."""
    return build_audit_timeline(
        Backlog(*read_target_and_loads(spark, sf_dir), ORDERS.key)
    )


AUDIT_AFTER_EACH_LOAD_SQL = f"""
WITH RECURSIVE {STAGED_CTES}, {BACKLOG_CTES},
turn_list AS (SELECT DISTINCT load_seq FROM loads),
stamps AS (
    SELECT DISTINCT load_seq AS born, loaded_at, source_file,
           (SELECT min(a.load_seq) FROM applied a WHERE a.order_id = w.order_id
            AND (w.load_seq IS NULL OR a.load_seq > w.load_seq)) AS died
    FROM (FROM applied UNION ALL BY NAME FROM base) w)
SELECT t.load_seq,
       (SELECT coalesce(sum(inserted), 0)::BIGINT FROM inserts i
        WHERE i.load_seq IS NULL OR i.load_seq <= t.load_seq) AS total_rows,
       count(DISTINCT source_file) AS files_loaded,
       min(loaded_at) AS earliest_load, max(loaded_at) AS latest_load
FROM turn_list t
LEFT JOIN stamps ON (born IS NULL OR born <= t.load_seq) AND (died IS NULL OR died > t.load_seq)
GROUP BY t.load_seq"""


def merge_change_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write a change data feed of inserts, updates and lineage-only updates (``restamp``)."""
    change_feed = history.build_change_feed(*read_target_and_loads(spark, sf_dir))
    return Dataset.new(spark, "history").store("order_changes", change_feed)


MERGE_CHANGE_FEED_SQL = f"""
WITH RECURSIVE {STAGED_CTES}, {BACKLOG_CTES},
states AS (
    SELECT *, struct_pack({VALUE_COLUMNS}) AS state
    FROM (FROM applied UNION ALL BY NAME FROM base)),
linked AS (
    SELECT *, (SELECT max(e.load_seq) FROM applied e
               WHERE e.order_id = s.order_id AND e.load_seq < s.load_seq) AS previous_load_seq
    FROM states s WHERE load_seq IS NOT NULL)
SELECT load_seq, row_no,
       (SELECT CASE WHEN count(*) = 0 THEN 'insert'
                    WHEN bool_and(o.state IS NOT DISTINCT FROM l.state) THEN 'restamp'
                    ELSE 'update' END
        FROM states o
        WHERE o.order_id = l.order_id AND o.load_seq IS NOT DISTINCT FROM l.previous_load_seq
       ) AS change_type,
       previous_load_seq, {TABLE_COLUMNS}
FROM linked l"""


def order_version_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the SCD Type 2 history of staged orders, with a validity interval for each version."""
    versions = history.build_version_history(read_input(spark, sf_dir, "staged_orders"))
    return Dataset.new(spark, "history").store("order_versions", versions)


ORDER_VERSION_HISTORY_SQL = f"""
WITH sent AS (
    SELECT *, struct_pack({VALUE_COLUMNS}) AS state FROM staged_orders
    QUALIFY row_no = max(row_no) OVER (PARTITION BY order_id, load_seq)),
starts AS (
    FROM sent
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY order_id ORDER BY load_seq))
SELECT order_id, row_number() OVER w AS version_no, {VALUE_COLUMNS}, load_seq, source_file,
       loaded_at AS valid_from, lead(loaded_at) OVER w AS valid_to
FROM starts WINDOW w AS (PARTITION BY order_id ORDER BY load_seq)"""


def table_as_of(
    spark: SparkSession, sf_dir: str, moment: datetime = DEFAULT_MOMENT
) -> DataFrame:
    """Reconstruct the orders table as of ``moment`` without modifying stored data."""
    target, loads = read_target_and_loads(spark, sf_dir)
    return Backlog(
        target, history.get_loads_as_of(loads, moment), ORDERS.key
    ).merged_table()


TABLE_AS_OF_SQL = f"""
WITH RECURSIVE base AS (FROM target_orders),
loads AS (
    FROM staged_orders WHERE load_seq <= (
        SELECT max(load_seq) FROM staged_orders WHERE loaded_at < TIMESTAMPTZ '{DEFAULT_MOMENT}')),
{BACKLOG_CTES}
SELECT * FROM merged"""


def undo_folder_loads(
    spark: SparkSession, sf_dir: str, folder: str = DEFAULT_WITHDRAWN_FOLDER
) -> DataFrame:
    """Rebuild the table without the loads from ``folder`` and record which were rolled back."""
    target, loads = read_target_and_loads(spark, sf_dir)
    dataset = Dataset.new(spark, "undo")
    rebuild_without(
        dataset,
        ORDER_TABLE,
        target,
        loads,
        history.get_loads_from_folder(loads, folder),
    )
    return dataset.read(ORDER_TABLE)


UNDO_FOLDER_LOADS_SQL = f"""
WITH RECURSIVE base AS (FROM target_orders),
loads AS (
    FROM staged_orders WHERE load_seq NOT IN (
        SELECT load_seq FROM staged_orders
        WHERE starts_with(source_file, '{DEFAULT_WITHDRAWN_FOLDER}'))),
{BACKLOG_CTES}
SELECT * FROM merged"""


def superseded_loads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each load's orders that no later load has superseded, to identify obsolete files."""
    return history.summarize_superseded_loads(
        read_input(spark, sf_dir, "staged_orders")
    )


SUPERSEDED_LOADS_SQL = """
WITH sent AS (
    SELECT load_seq, count(*) AS copies,
           lead(load_seq) OVER (PARTITION BY order_id ORDER BY load_seq) AS resent_by
    FROM staged_orders GROUP BY order_id, load_seq)
SELECT load_seq, sum(copies)::BIGINT AS rows_loaded, count(*) AS orders_sent,
       count(*) - count(resent_by) AS orders_current,
       if(orders_current = 0, max(resent_by), NULL) AS superseded_by
FROM sent GROUP BY load_seq"""


def reupload_diff(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Diff each re-uploaded file against its previous version, including dropped orders."""
    return history.compare_reuploads(read_input(spark, sf_dir, "staged_orders"))


REUPLOAD_DIFF_SQL = f"""
WITH sent AS (
    SELECT source_file, load_seq, order_id, struct_pack({VALUE_COLUMNS}) AS state
    FROM staged_orders
    QUALIFY row_no = max(row_no) OVER (PARTITION BY source_file, load_seq, order_id)),
versions AS (
    SELECT source_file, load_seq, lag(load_seq) OVER w AS previous_load_seq,
           lag(count(*)) OVER w AS previous_size
    FROM sent GROUP BY source_file, load_seq
    WINDOW w AS (PARTITION BY source_file ORDER BY load_seq))
SELECT v.source_file, v.load_seq, previous_load_seq, count(*) - count(o.order_id) AS added,
       any_value(previous_size) - count(o.order_id) AS dropped,
       count(o.order_id) FILTER (o.state IS DISTINCT FROM n.state) AS changed,
       count(o.order_id) FILTER (o.state IS NOT DISTINCT FROM n.state) AS unchanged
FROM versions v JOIN sent n USING (source_file, load_seq)
LEFT JOIN sent o
    ON o.source_file = v.source_file AND o.load_seq = previous_load_seq AND o.order_id = n.order_id
WHERE previous_load_seq IS NOT NULL GROUP BY v.source_file, v.load_seq, previous_load_seq"""


def identical_uploads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find duplicate uploads by content, under any name; loading them can revert corrections."""
    return find_duplicate_uploads(read_input(spark, sf_dir, "upload_lines"))


IDENTICAL_UPLOADS_SQL = f"""
WITH {_DATA_LINES_CTES}
SELECT upload_id, min(upload_id) OVER (PARTITION BY text) AS original_upload_id,
       len(text) AS data_lines
FROM texts QUALIFY upload_id > original_upload_id"""


def near_duplicate_uploads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find all upload pairs whose distinct data lines have a Jaccard similarity of at least 0.8."""
    return find_similar_uploads(read_input(spark, sf_dir, "upload_lines"))


NEAR_DUPLICATE_UPLOADS_SQL = f"""
WITH {_DATA_LINES_CTES},
items AS (
    SELECT *, count(*) OVER (PARTITION BY upload_id) AS size
    FROM (SELECT DISTINCT upload_id, content FROM data_lines))
SELECT a.upload_id AS upload_a, b.upload_id AS upload_b,
       count(*) / (any_value(a.size + b.size) - count(*)) AS similarity
FROM items a JOIN items b ON a.content = b.content AND a.upload_id < b.upload_id
GROUP BY ALL HAVING similarity >= 0.8"""


def upload_families(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group uploads that are versions of one export, linked by re-uploads and renamed copies."""
    return group_related_uploads(
        *read_inputs(spark, sf_dir, "arrivals", "upload_lines")
    )


UPLOAD_FAMILIES_SQL = f"""
WITH RECURSIVE {_DATA_LINES_CTES},
nodes AS (SELECT upload_id AS node, max(uploaded_at) AS uploaded_at FROM arrivals GROUP BY ALL),
arrived_texts AS (FROM texts WHERE upload_id IN (SELECT node FROM nodes)),
edges AS MATERIALIZED (
    SELECT x.upload_id AS a, y.upload_id AS b
    FROM arrivals x JOIN arrivals y USING (bucket_name, object_name)
    UNION
    SELECT x.upload_id, y.upload_id FROM arrived_texts x JOIN arrived_texts y USING (text)),
{COMPONENT_CTES}
SELECT node AS upload_id, lowest AS family_id, count(*) OVER (PARTITION BY lowest) AS family_size,
       first(node) OVER (PARTITION BY lowest ORDER BY uploaded_at DESC, node DESC)
           AS latest_upload_id
FROM components JOIN nodes USING (node)"""
