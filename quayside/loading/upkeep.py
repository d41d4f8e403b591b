"""Table maintenance: deduplication, rollbacks, control totals and compaction."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from quayside.feed import ORDERS, Feed
from quayside.loading.upserts import find_matching_folders, get_merge_scope
from quayside.operators.audit import (
    deduplicate_by_load_time,
    find_duplicate_keys,
    get_removed_duplicates,
)
from quayside.operators.backlog import Backlog
from quayside.operators.joins import semi_join, anti_join
from quayside.operators.merge import get_retained_rows, compute_row_changes, upsert
from quayside.operators.totals import DAILY_GROUP, update_totals, compute_daily_totals
from quayside.session import run_in_parallel
from quayside.storage.buckets import ROWS_PER_BUCKET, compute_bucket_count, bucket_label
from quayside.storage.checkpoints import FrameLike, checkpoint, materialize_with_stats
from quayside.storage.dataset import Dataset
from quayside.storage.drafts import SPLIT_COLUMN, Transaction


def remove_duplicates(dataset: Dataset, table: str, feed: Feed = ORDERS) -> None:
    """Keep the most recently loaded row per key and move duplicates to ``<table>_surplus``."""

    def deduplicate(txn: Transaction) -> None:
        duplicate_keys = materialize_with_stats(
            find_duplicate_keys(txn.read(table), feed.key)
        )
        folders = find_matching_folders(txn, table, duplicate_keys, feed.key)
        target_df = txn.read(table, folders)
        duplicates_df = checkpoint(semi_join(target_df, duplicate_keys, feed.key))
        latest_df = deduplicate_by_load_time(duplicates_df, feed)
        deduplicated_df = get_retained_rows(
            target_df, duplicate_keys, feed.key
        ).unionByName(latest_df)
        run_in_parallel(
            dataset.spark,
            lambda: txn.rewrite(table, folders, deduplicated_df),
            lambda: txn.append(
                f"{table}_surplus", get_removed_duplicates(duplicates_df, latest_df)
            ),
        )

    dataset.update(deduplicate)


def rebuild_without(
    dataset: Dataset,
    table: str,
    base_df: DataFrame,
    loads_df: DataFrame,
    withdrawn_df: DataFrame,
    feed: Feed = ORDERS,
) -> None:
    """Rebuild the table by replaying ``loads_df`` onto ``base_df``, excluding ``withdrawn_df``.

    The remaining loads are re-evaluated, since a withdrawn load may have caused them to fail. The
    withdrawn ``load_seq`` values are recorded in ``<table>_withdrawn``.
    """
    withdrawn_seqs = materialize_with_stats(withdrawn_df.select("load_seq"))
    rebuilt_df = Backlog(
        base_df, anti_join(loads_df, withdrawn_seqs, ["load_seq"]), feed.key
    ).merged_table()

    def replace_tables(txn: Transaction) -> None:
        txn.create(table, feed.table_schema)
        txn.replace(table, rebuilt_df)
        txn.replace(f"{table}_withdrawn", withdrawn_seqs.rows)

    dataset.update(replace_tables)


class CompactionStats(NamedTuple):
    """A table's data file and row counts before and after compaction."""

    files_before: int
    files_after: int
    rows_before: int
    rows_after: int


def compact(
    dataset: Dataset,
    table: str,
    sort_by: list[str],
    rows_per_file: int = ROWS_PER_BUCKET,
) -> CompactionStats:
    """Compact a table fragmented by many small loads into fewer, sorted files.

    Files average 50-100% of ``rows_per_file``, and rows with the same key go to the same file.
    Rows are bucketed by the table's key, falling back to ``sort_by``. If a concurrent load commits
    first, compaction is retried so that the load is not lost.
    """
    counts_before = []

    def rewrite(txn: Transaction) -> None:
        df = txn.read(table)
        num_buckets = compute_bucket_count(txn.row_count(table), rows_per_file, least=1)
        counts_before[:] = dataset.count_files(
            table, txn.folders(table)
        ), txn.row_count(table)
        bucketed_df = df.withColumn(
            SPLIT_COLUMN, bucket_label(txn.key(table) or sort_by, num_buckets)
        )
        txn.replace(
            table,
            bucketed_df.repartition(num_buckets, SPLIT_COLUMN),
            SPLIT_COLUMN,
            sort_by,
        )

    dataset.update(rewrite)
    snapshot = dataset.refresh()
    files_after = dataset.count_files(table, snapshot.folders[table])
    return CompactionStats(
        counts_before[0], files_after, counts_before[1], snapshot.row_counts[table]
    )


class DailyTotals:
    """Control totals by order date and region, updated atomically with the orders table."""

    def __init__(self, dataset: Dataset, table: str):
        self._dataset = dataset
        self._orders = table
        self._totals = f"{table}_daily_totals"

    def rebuild(self) -> None:
        """Recompute the totals from the full orders table."""
        self._dataset.update(
            lambda txn: txn.replace(
                self._totals, compute_daily_totals(txn.read(self._orders))
            )
        )

    def upsert_orders(self, batch: FrameLike) -> None:
        """Upsert a batch with one row per order and incrementally update the totals."""

        def merge(txn: Transaction) -> None:
            folders, target_df, retained_df = get_merge_scope(
                txn, self._orders, batch, ORDERS.key
            )
            merged_df = upsert(target_df, batch, ORDERS.key)
            deltas_df = compute_daily_totals(
                compute_row_changes(target_df, batch, ORDERS.key)
            )
            totals_df = update_totals(txn.read(self._totals), deltas_df, DAILY_GROUP)
            run_in_parallel(
                self._dataset.spark,
                lambda: txn.rewrite(self._orders, folders, merged_df, kept=retained_df),
                lambda: txn.replace(self._totals, totals_df),
            )

        self._dataset.update(merge)

    def read(self) -> DataFrame:
        """Read the stored totals."""
        return self._dataset.read(self._totals)
