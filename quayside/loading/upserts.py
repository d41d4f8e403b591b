"""Upserts into stored tables that rewrite only the folders containing a matching key.

The batch's keys determine which buckets to scan, and only their key column is read. All other
folders are left untouched, so a batch of new keys costs no more than an append. Within the
rewritten folders, rows that cannot match the batch are copied without a shuffle.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, date_format, expr, substring_index
from pyspark.sql.types import StructType

from quayside.feed import Feed
from quayside.functions.text import or_unknown
from quayside.operators.backlog import Backlog
from quayside.operators.joins import join_lookup, split_by_candidate_keys
from quayside.operators.merge import (
    Condition,
    always,
    differs_in,
    latest_per_key,
    count_merge_actions,
    ranks_higher,
    get_unmatched_rows,
    upsert,
)
from quayside.session import run_in_parallel
from quayside.storage.catalog import FOLDER_COLUMN
from quayside.storage.checkpoints import (
    MaterializedFrame,
    FrameLike,
    broadcast_if_small,
    materialize_with_stats,
    plain,
)
from quayside.storage.dataset import Dataset
from quayside.storage.drafts import Transaction


def find_matching_folders(
    txn: Transaction, table: str, batch: FrameLike, key: Sequence[str]
) -> list[str]:
    """Return the folders that contain any key in the batch, which must have one row per key."""
    candidate_folders = txn.folders_near(table, plain(batch).select(*key))
    if not candidate_folders:
        return []
    key_locations = (
        txn.read_with_folder(table, candidate_folders)
        .select(*key, FOLDER_COLUMN)
        .distinct()
    )
    matches = key_locations.join(
        broadcast_if_small(batch, *key), list(key), "left_semi"
    )
    return sorted(
        row[FOLDER_COLUMN] for row in matches.select(FOLDER_COLUMN).distinct().collect()
    )


class MergeScope(NamedTuple):
    """The ``folders`` with matching keys, split into candidate ``rows`` and unaffected ``kept`` rows."""

    folders: list[str]
    rows: MaterializedFrame
    kept: DataFrame


def get_merge_scope(
    txn: Transaction, table: str, batch: FrameLike, key: Sequence[str]
) -> MergeScope:
    """Return the folders and rows that a batch with one row per key can affect."""
    candidate_folders = txn.folders_near(table, plain(batch).select(*key))
    return get_merge_scope_from_rows(
        txn.read_with_folder(table, candidate_folders), batch, key
    )


def get_merge_scope_from_rows(
    target_df: DataFrame, batch: FrameLike, key: Sequence[str]
) -> MergeScope:
    """Like ``get_merge_scope``, for rows read with their folder column. Only keys are shuffled."""
    key_locations = join_lookup(
        target_df.select(*key, FOLDER_COLUMN),
        broadcast_if_small(batch, *key),
        key,
        "left_semi",
    )
    matches = materialize_with_stats(key_locations, folders=collect_set(FOLDER_COLUMN))
    folders = sorted(matches.figures["folders"])
    folder_rows = target_df.filter(col(FOLDER_COLUMN).isin(folders)).drop(FOLDER_COLUMN)
    candidate_rows, unaffected_rows = split_by_candidate_keys(folder_rows, matches, key)
    return MergeScope(folders, materialize_with_stats(candidate_rows), unaffected_rows)


def upsert_batch(
    txn: Transaction,
    table: str,
    batch: FrameLike,
    key: Sequence[str],
    update_condition: Condition = always,
) -> None:
    """Upsert a batch with one row per key, creating the table if it does not exist."""
    txn.create_for(table, plain(batch), key)
    batch_size = batch.count if isinstance(batch, MaterializedFrame) else 0
    if (
        txn.folders(table)
        and (scope := get_merge_scope(txn, table, batch, key)).folders
    ):
        merged = upsert(scope.rows, batch, key, update_condition)
        txn.rewrite(table, scope.folders, merged, new_rows=batch_size, kept=scope.kept)
    else:
        txn.append(table, plain(batch), batch_size)


def insert_new(
    txn: Transaction, table: str, batch: DataFrame, key: Sequence[str]
) -> None:
    """Append the rows whose key is not yet in the table. The batch must have one row per key."""
    txn.create_for(table, batch, key)
    source = materialize_with_stats(batch)
    if source.count:
        new_rows = get_unmatched_rows(
            txn.read_near(table, source.rows.select(*key)), source, key
        )
        txn.append(table, new_rows, source.count)


def upsert_latest(
    txn: Transaction,
    table: str,
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
) -> None:
    """Upsert ``df``, keeping the latest stored or incoming row per key according to ``order_by``.

    The table stores the ordering columns, so batches can arrive out of order or be replayed.
    """
    batch = materialize_with_stats(latest_per_key(df, key, order_by))
    upsert_batch(txn, table, batch, key, ranks_higher(order_by))


def upsert_with_quarantine(
    dataset: Dataset,
    table: str,
    df: DataFrame,
    schema: StructType,
    key: Sequence[str],
    order_by: Sequence[str],
) -> None:
    """Run ``upsert_latest`` for any schema.

    Rows with a null in a non-nullable column are appended to ``<table>_quarantine`` instead.
    """
    not_null_checks = [
        f"`{field.name}` IS NOT NULL" for field in schema if not field.nullable
    ]
    is_complete = expr(" AND ".join(not_null_checks or ["true"]))
    df = df.select(*schema.fieldNames())

    def merge(txn: Transaction) -> None:
        txn.create(table, schema, key)
        run_in_parallel(
            dataset.spark,
            lambda: upsert_latest(txn, table, df.filter(is_complete), key, order_by),
            lambda: txn.append(f"{table}_quarantine", df.filter(~is_complete)),
        )

    dataset.update(merge)


def upsert_changed(dataset: Dataset, table: str, batch: FrameLike, feed: Feed) -> None:
    """Upsert one row per key, skipping unchanged rows so that their audit columns are preserved.

    The counts of inserted, updated and unchanged rows are appended to ``<table>_merge_counts``.
    """
    has_changed = differs_in(feed.values)

    def merge(txn: Transaction) -> None:
        folders, target, unaffected_rows = get_merge_scope(txn, table, batch, feed.key)
        merged = upsert(target, batch, feed.key, has_changed)
        counts = count_merge_actions(target, batch, feed.key, has_changed)
        run_in_parallel(
            dataset.spark,
            lambda: txn.rewrite(table, folders, merged, kept=unaffected_rows),
            lambda: txn.append(f"{table}_merge_counts", counts),
        )

    dataset.update(merge)


def merge_backlog(
    dataset: Dataset, table: str, loads: DataFrame, key: Sequence[str]
) -> None:
    """Merge loads in ``load_seq`` order and record rejected loads in ``<table>_rejected``."""

    def merge(txn: Transaction) -> None:
        candidate_rows = txn.read_with_folder(
            table, txn.folders_near(table, loads.select(*key))
        )
        backlog = Backlog(candidate_rows, loads, key, part=FOLDER_COLUMN)
        run_in_parallel(
            dataset.spark,
            lambda: txn.rewrite(table, backlog.touched_parts, backlog.merged_table()),
            lambda: txn.append(f"{table}_rejected", backlog.rejected_loads()),
        )

    dataset.update(merge)


class MonthlyPartitionedTable:
    """A table partitioned by the month of a date column, with null dates in ``unknown``.

    The layout is preserved only if all writes go through this class.
    """

    def __init__(
        self, dataset: Dataset, table: str, date_column: str, month_column: str
    ):
        self._dataset = dataset
        self._table = table
        self._date_column = date_column
        self._month_column = month_column

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``."""
        partitioned_df = self._by_month(df)
        self._dataset.update(
            lambda txn: txn.replace(self._table, partitioned_df, self._month_column)
        )

    def upsert(self, batch: FrameLike, key: Sequence[str]) -> None:
        """Upsert one row per key, rewriting only the affected monthly partitions.

        Keys are matched across all partitions, since an update may move a row to another month.
        """
        months_df = plain(batch).select(self._month().alias("month")).distinct()
        batch_months = {row["month"] for row in months_df.collect()}

        def merge(txn: Transaction) -> None:
            affected = set(find_matching_folders(txn, self._table, batch, key))
            affected.update(
                f for f in txn.folders(self._table) if f.split("=")[-1] in batch_months
            )
            folders = sorted(affected)
            merged = upsert(txn.read(self._table, folders), batch, key)
            txn.rewrite(
                self._table, folders, self._by_month(merged), self._month_column
            )

        self._dataset.update(merge)

    def read(self) -> DataFrame:
        """Read the table, deriving the month column from each row's partition folder."""
        folders = self._dataset.refresh().folders[self._table]
        df = self._dataset.entry(self._table).read_folders(folders)
        month = substring_index(FOLDER_COLUMN, "=", -1)
        return df.withColumn(self._month_column, month).drop(FOLDER_COLUMN)

    def _month(self) -> Column:
        return or_unknown(date_format(self._date_column, "yyyy-MM"))

    def _by_month(self, df: DataFrame) -> DataFrame:
        # Rebalancing writes a small month as one file and spreads a large one over many tasks.
        with_month = df.withColumn(self._month_column, self._month())
        return with_month.hint("rebalance", self._month_column)
