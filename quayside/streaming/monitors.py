"""Streaming jobs that monitor the upload bucket and the loader.

None of them uses a watermark, because events can arrive days late and must never be dropped. State
that grows with event volume is therefore persisted in tables instead of an in-memory state store.
The tables are bucketed by key, so a micro-batch reads only the buckets for its notices or files.
"""

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from quayside.functions.times import utc_now
from quayside.loading.upserts import insert_new, upsert_batch
from quayside.operators.arrivals import (
    hourly_traffic,
    classify_deliveries,
    with_source_file,
)
from quayside.operators.joins import semi_join, anti_join
from quayside.operators.logs import (
    TIME_LIMIT_SECONDS,
    extract_milestones,
    find_overdue_uploads,
)
from quayside.session import run_in_parallel
from quayside.sources.notices import (
    WATCHED_BUCKET,
    decode_notices,
    finished_uploads,
    extract_finished_uploads,
)
from quayside.storage.checkpoints import checkpoint, materialize_with_stats
from quayside.storage.dataset import Dataset
from quayside.storage.drafts import Transaction
from quayside.storage.versions import StreamBatch
from quayside.streaming.batches import start_stream

FILE_KEY = ["source_file"]


def start_decoding(
    dataset: Dataset,
    table: str,
    notices: DataFrame,
    bucket: str = WATCHED_BUCKET,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append each finished upload to ``table`` once and quarantine unreadable notices."""

    def process_batch(batch_df: DataFrame, batch: StreamBatch) -> None:
        decoded = checkpoint(decode_notices(batch_df, bucket))
        uploads = extract_finished_uploads(decoded)
        unreadable = (
            decoded.filter("verdict = 'unreadable'")
            .select(*batch_df.columns)
            .distinct()
        )

        def insert_notices(txn: Transaction) -> None:
            run_in_parallel(
                dataset.spark,
                lambda: insert_new(txn, table, uploads, ["notice_id"]),
                lambda: insert_new(
                    txn, f"{table}_quarantine", unreadable, ["notice_id"]
                ),
            )

        dataset.update(insert_notices, batch)

    return start_stream(notices, dataset, table, process_batch, trigger_interval)


def start_labelling(
    dataset: Dataset,
    table: str,
    arrivals: DataFrame,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append arrivals to ``table``, labelled as first upload, re-upload or duplicate delivery.

    Arrivals must be ordered by ``arrival_seq``. Previously seen file names are read from ``table``.
    """

    def process_batch(batch_df: DataFrame, batch: StreamBatch) -> None:
        def append_arrivals(txn: Transaction) -> None:
            incoming = with_source_file(batch_df)
            history = (
                txn.read_near(table, incoming) if txn.has(table) else incoming.limit(0)
            )
            labelled = classify_deliveries(batch_df, history)
            txn.create_for(table, labelled, FILE_KEY)
            txn.append(table, labelled)

        dataset.update(append_arrivals, batch)

    return start_stream(arrivals, dataset, table, process_batch, trigger_interval)


def start_hourly_traffic(
    dataset: Dataset,
    table: str,
    arrivals: DataFrame,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert hourly traffic metrics into ``table``. The state has one row per bucket and hour."""

    def process_batch(batch_df: DataFrame, batch: StreamBatch) -> None:
        # Materialize replayed batches too: the state store only advances when a batch is computed.
        metrics = materialize_with_stats(batch_df)
        key = ["bucket_name", "window_start"]
        dataset.update(lambda txn: upsert_batch(txn, table, metrics, key), batch)

    return start_stream(
        hourly_traffic(arrivals), dataset, table, process_batch, trigger_interval
    )


def start_overdue_alerts(
    dataset: Dataset,
    table: str,
    notices: DataFrame,
    logs: DataFrame,
    bucket: str = WATCHED_BUCKET,
    trigger_interval: str | None = None,
    clock: Callable[[], datetime] = utc_now,
) -> StreamingQuery:
    """Maintain alerts in ``table`` for CSV uploads with no merge logged within the time limit.

    An upload stays in ``<table>_pending`` until ``clock`` passes its deadline. Either stream may
    lag behind the other, so an alert is retracted when a log entry shows an on-time merge, no
    matter how late that entry arrives.
    """
    milestone_table = f"{table}_milestones"
    pending_table = f"{table}_pending"
    upload_cols = ["notice_id", "source_file", "published_at"]

    def update_alerts(batch_df: DataFrame, txn: Transaction) -> None:
        is_overdue = col("published_at") < lit(
            clock() - timedelta(seconds=TIME_LIMIT_SECONDS)
        )
        uploads = finished_uploads(
            batch_df.filter("notice_id IS NOT NULL"), bucket
        ).select(*upload_cols)
        milestones = new_milestones = extract_milestones(batch_df)
        folders, unaffected_alerts = [], None
        if txn.has(table):
            uploads = checkpoint(
                uploads.union(txn.read(pending_table).select(*upload_cols))
            )
            affected_files = materialize_with_stats(
                uploads.select(*FILE_KEY)
                .union(new_milestones.select(*FILE_KEY))
                .distinct()
            )
            if not affected_files.count:
                return
            folders = txn.folders_near(table, affected_files.rows)
            alerts = txn.read(table, folders)
            uploads = uploads.union(
                semi_join(alerts, affected_files, FILE_KEY).select(*upload_cols)
            ).distinct()
            milestones = milestones.unionByName(
                txn.read_near(milestone_table, affected_files.rows)
            )
            unaffected_alerts = anti_join(alerts, affected_files, FILE_KEY)

        candidates = checkpoint(find_overdue_uploads(uploads, milestones))
        overdue = (
            candidates.filter(is_overdue)
            if unaffected_alerts is None
            else unaffected_alerts.unionByName(candidates.filter(is_overdue))
        )
        txn.create_for(table, overdue, FILE_KEY)
        txn.create_for(milestone_table, new_milestones, FILE_KEY)
        run_in_parallel(
            dataset.spark,
            lambda: txn.rewrite(table, folders, overdue),
            lambda: txn.replace(pending_table, candidates.filter(~is_overdue)),
            lambda: txn.append(milestone_table, new_milestones),
        )

    def process_batch(batch_df: DataFrame, batch: StreamBatch) -> None:
        dataset.update(lambda txn: update_alerts(batch_df, txn), batch)

    events = notices.unionByName(logs, allowMissingColumns=True)
    if trigger_interval:
        # Deadlines also expire while the sources are idle, so heartbeat rows keep batches running.
        heartbeat = (
            dataset.spark.readStream.format("rate").load(numPartitions=1).select()
        )
        events = events.unionByName(heartbeat, allowMissingColumns=True)
    return start_stream(events, dataset, table, process_batch, trigger_interval)
