"""Batch jobs that run the loader over all arrivals."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quayside.loading.files import prune_lines_by_upload_range
from quayside.loading.loader import Loader
from quayside.loading.outcomes import files_to_resend, dry_run_load
from quayside.operators.waves import WAVE, WAVES, assign_waves
from quayside.plans.common import (
    ORDER_TABLE,
    read_arrivals_and_lines,
    create_orders_dataset,
)
from quayside.plans.files import CHECKED_FILES_CTES
from quayside.plans.merging import BACKLOG_CTES, FOLDED_CTES, TABLE_COLUMNS
from quayside.session import run_in_parallel
from quayside.sources.inputs import read_inputs
from quayside.storage.dataset import Dataset

INGEST_CTES = f"""{CHECKED_FILES_CTES},
base AS (FROM target_orders),
loads AS (SELECT arrival_seq AS load_seq, line_no, line_text, {TABLE_COLUMNS} FROM staged),
{BACKLOG_CTES},
outcomes AS (
    SELECT a.*,
           CASE WHEN NOT is_csv THEN 'skipped' WHEN NOT accepted THEN 'load_failed'
                WHEN r.load_seq IS NOT NULL THEN 'merge_failed' ELSE 'loaded' END AS status,
           if(status = 'loaded', data_lines, NULL) AS rows_loaded,
           coalesce(inserted, 0) AS inserted
    FROM addressed a LEFT JOIN verdicts USING (arrival_seq)
    LEFT JOIN rejected r ON r.load_seq = a.arrival_seq
    LEFT JOIN inserts i ON i.load_seq = a.arrival_seq)"""


def ingest_uploads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate incoming CSV files, upsert them with lineage columns and return the orders table."""
    loader = Loader(create_orders_dataset(spark, sf_dir, "ingest"), ORDER_TABLE)
    loader.upsert(*read_arrivals_and_lines(spark, sf_dir))
    return loader.read()


INGEST_UPLOADS_SQL = f"WITH RECURSIVE {INGEST_CTES} SELECT * FROM merged"


def load_outcome_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the loader and return its log, which marks each arrival as skipped, loaded or failed."""
    loader = Loader(create_orders_dataset(spark, sf_dir, "ingest"), ORDER_TABLE)
    loader.upsert(*read_arrivals_and_lines(spark, sf_dir))
    return loader.read_log().drop("errors", "arrived_at")


LOAD_OUTCOME_LOG_SQL = f"""
WITH RECURSIVE {INGEST_CTES}
SELECT arrival_seq, source_file, status, rows_loaded,
       (SELECT count(*) FROM base) + sum(inserted) OVER (ORDER BY arrival_seq)::BIGINT
           AS table_rows,
       strftime(timezone('UTC', arrived_at), '%Y%m%d%H%M%S') AS load_label,
       'Loaded ' || rows_loaded || ' rows from ' || object_name AS message
FROM outcomes"""


def concurrent_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split arrivals across concurrent loaders that write to one table and share only its folder.

    The writes are serializable: the result matches running the loaders in commit order.
    """
    arrivals, lines = read_arrivals_and_lines(spark, sf_dir)
    dataset = create_orders_dataset(spark, sf_dir, "ingest")
    batches = assign_waves(arrivals, "arrival_seq")

    def ingest_wave(wave_no: int) -> None:
        writer_dataset = Dataset.open(
            spark, f"{dataset.name}_{wave_no}", dataset.home.path
        )
        batch = batches.filter(col(WAVE) == wave_no)
        Loader(writer_dataset, ORDER_TABLE).upsert(
            batch, prune_lines_by_upload_range(batch, lines)
        )

    run_in_parallel(spark, *(partial(ingest_wave, wave_no) for wave_no in range(WAVES)))
    return dataset.read(ORDER_TABLE)


def append_uploads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append all rows from valid CSV files to the stored table without matching on keys."""
    loader = Loader(create_orders_dataset(spark, sf_dir, "ingest"), ORDER_TABLE)
    loader.append(*read_arrivals_and_lines(spark, sf_dir))
    return loader.read()


APPEND_UPLOADS_SQL = f"""
WITH {CHECKED_FILES_CTES}
SELECT * FROM target_orders UNION ALL SELECT {TABLE_COLUMNS} FROM staged"""


def ingest_with_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine invalid lines and upsert the rest instead of rejecting entire files."""
    loader = Loader(create_orders_dataset(spark, sf_dir, "ingest"), ORDER_TABLE)
    loader.upsert_valid_lines(*read_arrivals_and_lines(spark, sf_dir))
    return loader.read()


INGEST_WITH_QUARANTINE_SQL = f"""
WITH {CHECKED_FILES_CTES},
base AS (FROM target_orders),
loads AS (SELECT arrival_seq AS load_seq, line_no AS row_no, {TABLE_COLUMNS} FROM stamped WHERE ok),
{FOLDED_CTES}
SELECT * FROM upserted"""


def retry_backlog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List files whose latest load fails. The loader never retries, so they must be resent."""
    inputs = read_inputs(spark, sf_dir, "arrivals", "upload_lines", "target_orders")
    return files_to_resend(dry_run_load(*inputs))


RETRY_BACKLOG_SQL = f"""
WITH RECURSIVE {INGEST_CTES},
marked AS (
    SELECT *, max(arrival_seq) FILTER (status = 'loaded') OVER (PARTITION BY source_file) AS mended
    FROM outcomes)
SELECT source_file, max(arrival_seq) AS last_arrival_seq, arg_max(status, arrival_seq) AS status,
       count(*) AS failures, min(arrived_at) AS failing_since, count(mended) > 0 AS ever_loaded
FROM marked WHERE is_csv AND (mended IS NULL OR arrival_seq > mended) GROUP BY source_file"""
