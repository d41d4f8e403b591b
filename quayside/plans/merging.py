"""Jobs that merge staged loads into the orders table or preview the effects of a merge."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count
from pyspark.sql.types import StructField, StructType

from quayside.feed import ORDERS
from quayside.loading.upserts import (
    MonthlyPartitionedTable,
    merge_backlog,
    upsert_changed,
    upsert_with_quarantine,
)
from quayside.operators import previews
from quayside.operators.backlog import Backlog, with_table_row_counts
from quayside.operators.components import group_loads_by_shared_keys
from quayside.operators.joins import anti_join
from quayside.operators.waves import WAVE, WAVES, assign_waves
from quayside.plans.common import (
    ORDER_TABLE,
    build_deduplicated_batch,
    create_orders_dataset,
    read_target_and_loads,
)
from quayside.sources.inputs import read_input
from quayside.storage.dataset import Dataset

TABLE_COLUMNS = ", ".join(ORDERS.table_columns)
VALUE_COLUMNS = ", ".join(ORDERS.values)

# Deduplicate ``loads`` to the latest row per order, then upsert those rows into ``base``.
FOLDED_CTES = f"""
folded AS (
    SELECT * FROM loads
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY load_seq DESC, row_no DESC) = 1),
upserted AS (
    SELECT {TABLE_COLUMNS} FROM base ANTI JOIN folded USING (order_id)
    UNION ALL
    SELECT {TABLE_COLUMNS} FROM folded LEFT JOIN (SELECT order_id FROM base) USING (order_id))"""

# Merge ``loads`` into ``base`` sequentially. Loads with duplicate keys are validated in load order.
BACKLOG_CTES = f"""
held AS MATERIALIZED (SELECT load_seq, order_id, count(*) AS copies FROM loads GROUP BY ALL),
suspects AS MATERIALIZED (
    SELECT r.load_seq, row_number() OVER (ORDER BY r.load_seq) AS step,
           bool_or(r.order_id IN (SELECT order_id FROM base)) AS hits_table,
           coalesce(list(e.load_seq) FILTER (e.load_seq IS NOT NULL), []) AS rivals
    FROM (SELECT * FROM held WHERE copies > 1) r
    LEFT JOIN held e ON e.order_id = r.order_id AND e.load_seq < r.load_seq
    GROUP BY r.load_seq),
turns(step, failed) AS (
    SELECT 0::BIGINT, []::BIGINT[]
    UNION ALL
    SELECT s.step, CASE WHEN hits_table OR NOT list_has_all(failed, rivals)
                        THEN list_append(failed, load_seq) ELSE failed END
    FROM turns t JOIN suspects s ON s.step = t.step + 1),
rejected AS (SELECT DISTINCT unnest(failed) AS load_seq FROM turns),
applied AS MATERIALIZED (SELECT * FROM loads ANTI JOIN rejected USING (load_seq)),
slots AS MATERIALIZED (
    SELECT NULL::BIGINT AS inserted_by, {TABLE_COLUMNS} FROM base
    UNION ALL
    SELECT load_seq, {TABLE_COLUMNS} FROM applied ANTI JOIN base USING (order_id)
    QUALIFY load_seq = min(load_seq) OVER (PARTITION BY order_id)),
last_rows AS (
    SELECT * FROM applied
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY load_seq DESC) = 1),
merged AS (
    SELECT {TABLE_COLUMNS} FROM (
        SELECT l.* FROM slots s JOIN last_rows l
        ON s.order_id = l.order_id AND inserted_by IS DISTINCT FROM load_seq)
    UNION ALL
    SELECT {TABLE_COLUMNS} FROM slots s ANTI JOIN last_rows l
    ON s.order_id = l.order_id AND inserted_by IS DISTINCT FROM load_seq),
inserts AS (SELECT inserted_by AS load_seq, count(*) AS inserted FROM slots GROUP BY ALL)"""

STAGED_CTES = "base AS (FROM target_orders), loads AS (FROM staged_orders)"


def merge_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge all staged loads as if applied sequentially, and return the target table."""
    dataset = create_orders_dataset(spark, sf_dir, "merge")
    merge_backlog(
        dataset, ORDER_TABLE, read_input(spark, sf_dir, "staged_orders"), ORDERS.key
    )
    return dataset.read(ORDER_TABLE)


MERGE_UPSERT_SQL = f"WITH RECURSIVE {STAGED_CTES}, {BACKLOG_CTES} SELECT * FROM merged"


def merge_load_outcomes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each load's merge status, insert and update counts, and resulting table row count."""
    target, loads = read_target_and_loads(spark, sf_dir)
    outcomes = Backlog(target, loads, ORDERS.key).outcomes()
    return with_table_row_counts(outcomes, "load_seq", target.count())


MERGE_LOAD_OUTCOMES_SQL = f"""
WITH RECURSIVE {STAGED_CTES}, {BACKLOG_CTES},
updates AS (
    SELECT load_seq, count(*) AS updated FROM applied JOIN slots USING (order_id)
    WHERE inserted_by IS DISTINCT FROM load_seq GROUP BY ALL)
SELECT load_seq, if(load_seq IN (FROM rejected), 'rejected', 'merged') AS status, rows_staged,
       coalesce(inserted, 0) AS rows_inserted, coalesce(updated, 0) AS rows_updated,
       (SELECT count(*) FROM base)
           + sum(coalesce(inserted, 0)) OVER (ORDER BY load_seq)::BIGINT AS table_rows
FROM (SELECT load_seq, count(*) AS rows_staged FROM loads GROUP BY ALL)
LEFT JOIN inserts USING (load_seq) LEFT JOIN updates USING (load_seq)"""


def merge_repeated_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find duplicate order IDs within a load, which either fail it or insert duplicate rows."""
    return previews.find_duplicates_within_loads(*read_target_and_loads(spark, sf_dir))


MERGE_REPEATED_KEYS_SQL = f"""
SELECT *, order_id IN (SELECT order_id FROM target_orders) AS in_target,
       EXISTS (FROM staged_orders e WHERE e.order_id = r.order_id AND e.load_seq < r.load_seq)
           AS in_earlier_load
FROM (SELECT load_seq, order_id, count(*) AS copies, min(row_no) AS first_row_no,
             count(DISTINCT struct_pack({VALUE_COLUMNS})) AS variants
      FROM staged_orders GROUP BY ALL HAVING copies > 1) r"""


def late_file_last_write_wins(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate loads by order ID, keeping the last loaded row regardless of order date."""
    latest = previews.deduplicate_loads(
        read_input(spark, sf_dir, "staged_orders"), versions=count("*")
    )
    return latest.select(*ORDERS.table_columns, *previews.LOAD_ORDER, "versions")


LATE_FILE_LAST_WRITE_WINS_SQL = f"""
WITH {STAGED_CTES}, {FOLDED_CTES}
SELECT {TABLE_COLUMNS}, load_seq, row_no, versions
FROM folded JOIN (SELECT order_id, count(*) AS versions FROM loads GROUP BY ALL) USING (order_id)"""


def merge_matched_update(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Preview the target rows a merge would update, with their new values and changed columns."""
    return previews.preview_updates(*read_target_and_loads(spark, sf_dir))


_CHANGED = ", ".join(
    f"if(f.{c} IS DISTINCT FROM b.{c}, '{c}', NULL)" for c in ORDERS.values
)

MERGE_MATCHED_UPDATE_SQL = f"""
WITH {STAGED_CTES}, {FOLDED_CTES}
SELECT f.* EXCLUDE (load_seq, row_no), b.source_file AS old_source_file,
       [c FOR c IN [{_CHANGED}] IF c IS NOT NULL] AS changed_columns
FROM folded f JOIN base b ON f.order_id = b.order_id"""


def merge_unmatched_insert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Preview the rows a merge would insert for staged orders not yet in the target table."""
    return previews.preview_inserts(*read_target_and_loads(spark, sf_dir))


MERGE_UNMATCHED_INSERT_SQL = f"""
WITH {STAGED_CTES}, {FOLDED_CTES}
SELECT {TABLE_COLUMNS}, first_load_seq
FROM folded ANTI JOIN base USING (order_id)
JOIN (SELECT order_id, min(load_seq) AS first_load_seq FROM loads GROUP BY ALL) USING (order_id)"""


def merge_retain_target(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return target rows with no match in any staged load, which a merge leaves unchanged."""
    return anti_join(*read_target_and_loads(spark, sf_dir), ORDERS.key)


MERGE_RETAIN_TARGET_SQL = (
    "SELECT * FROM target_orders ANTI JOIN staged_orders USING (order_id)"
)


def merge_month_folders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert into a table partitioned by order month, moving rows whose month changes."""
    table = MonthlyPartitionedTable(
        Dataset.new(spark, "months"), ORDER_TABLE, "order_date", "order_month"
    )
    table.replace(read_input(spark, sf_dir, "target_orders"))
    table.upsert(build_deduplicated_batch(spark, sf_dir), ORDERS.key)
    return table.read()


MERGE_MONTH_FOLDERS_SQL = f"""
WITH {STAGED_CTES}, {FOLDED_CTES}
SELECT *, coalesce(strftime(order_date, '%Y-%m'), 'unknown') AS order_month FROM upserted"""


def merge_skip_unchanged(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run an idempotent upsert in which unchanged rows keep their audit column values."""
    dataset = create_orders_dataset(spark, sf_dir, "merge")
    upsert_changed(
        dataset, ORDER_TABLE, build_deduplicated_batch(spark, sf_dir), ORDERS
    )
    return dataset.read(ORDER_TABLE)


MERGE_SKIP_UNCHANGED_SQL = f"""
WITH {STAGED_CTES}, {FOLDED_CTES}
SELECT b.* FROM base b LEFT JOIN folded f ON f.order_id = b.order_id
WHERE f.order_id IS NULL OR coalesce({_CHANGED}) IS NULL
UNION ALL
SELECT f.* EXCLUDE (load_seq, row_no) FROM folded f LEFT JOIN base b ON f.order_id = b.order_id
WHERE b.order_id IS NULL OR coalesce({_CHANGED}) IS NOT NULL"""


def merge_composite_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert events on a composite key, keeping the latest event per user and event type."""
    key = ["user_id", "event_type"]
    order_by = ["ts", "event_id", "value", "props"]
    events = read_input(spark, sf_dir, "events").select(
        *key, "event_id", "ts", "value", "props"
    )
    schema = StructType(
        [
            StructField(f.name, f.dataType, f.name not in (*key, "ts"))
            for f in events.schema
        ]
    )
    dataset = Dataset.new(spark, "events")
    batched_events = assign_waves(events, "ts")
    for batch_id in range(WAVES):
        batch = batched_events.filter(col(WAVE) == batch_id)
        upsert_with_quarantine(dataset, "latest_events", batch, schema, key, order_by)
    return dataset.read("latest_events")


MERGE_COMPOSITE_KEY_SQL = """
SELECT user_id, event_type, event_id, ts, value, props FROM events
WHERE user_id IS NOT NULL AND event_type IS NOT NULL AND ts IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY user_id, event_type
    ORDER BY ts DESC, event_id DESC, value DESC NULLS LAST, props DESC NULLS LAST) = 1"""


def risky_overwrites(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count updates per load that would null a value, backdate an order or change its region."""
    return previews.count_risky_overwrites(*read_target_and_loads(spark, sf_dir))


_ERASED = " OR ".join(f"(s.{c} IS NULL AND t.{c} IS NOT NULL)" for c in ORDERS.values)

RISKY_OVERWRITES_SQL = f"""
SELECT load_seq, count(t.order_id) AS matched, count(*) FILTER ({_ERASED}) AS erasing,
       count(*) FILTER (s.order_date < t.order_date) AS backdating,
       count(*) FILTER (s.region <> t.region) AS region_moves
FROM staged_orders s LEFT JOIN target_orders t ON s.order_id = t.order_id GROUP BY load_seq"""


def lookalike_order_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find unmatched staged order IDs that differ from a target ID only in case or padding."""
    return previews.find_near_duplicate_ids(*read_target_and_loads(spark, sf_dir))


LOOKALIKE_ORDER_IDS_SQL = """
WITH ids AS (
    SELECT order_id, count(load_seq) AS staged_rows, min(load_seq) AS first_load_seq,
           bool_or(load_seq IS NULL) AS is_stored,
           translate(trim(order_id, ' '), 'abcdefghijklmnopqrstuvwxyz',
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS folded
    FROM (FROM staged_orders UNION ALL BY NAME FROM target_orders) GROUP BY order_id)
SELECT s.order_id AS staged_order_id, t.order_id AS target_order_id, s.staged_rows, s.first_load_seq
FROM ids s JOIN ids t USING (folded) WHERE t.is_stored AND NOT s.is_stored"""


def independent_load_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split the backlog into load groups with disjoint keys that can be merged independently."""
    return group_loads_by_shared_keys(
        read_input(spark, sf_dir, "staged_orders"), ORDERS.key
    )


# Connected components: label each of ``nodes`` with the lowest node reachable via ``edges``,
# which must contain both directions of every edge.
COMPONENT_CTES = """
reach(node, lowest) AS (
    SELECT node, node FROM nodes WHERE node NOT IN (SELECT a FROM edges WHERE b < a)
    UNION
    SELECT b, lowest FROM reach JOIN edges ON a = node WHERE b > lowest),
components AS (SELECT node, min(lowest) AS lowest FROM reach GROUP BY node)"""

INDEPENDENT_LOAD_GROUPS_SQL = f"""
WITH RECURSIVE nodes AS (SELECT load_seq AS node, count(*) AS size FROM staged_orders GROUP BY ALL),
edges AS MATERIALIZED (
    SELECT DISTINCT x.load_seq AS a, y.load_seq AS b
    FROM staged_orders x JOIN staged_orders y USING (order_id)),
{COMPONENT_CTES}
SELECT node AS load_seq, lowest AS group_id, count(*) OVER (PARTITION BY lowest) AS group_loads,
       sum(size) OVER (PARTITION BY lowest)::BIGINT AS group_rows
FROM components JOIN nodes USING (node)"""
