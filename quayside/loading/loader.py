"""Load incoming CSV files into a stored table.

``arrivals_df`` has one row per delivery: ``arrival_seq``, ``upload_id``, ``object_name``,
``arrived_at``, and either ``bucket_name`` or a precomputed ``source_file``. ``text_source``
provides the upload contents, either as a DataFrame of ``upload_id``, ``line_no`` and ``line_text``
or as files in storage.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from quayside.feed import ORDERS, Feed
from quayside.loading.files import StagedFiles, TextSource, stage_files
from quayside.loading.outcomes import build_dead_letters, build_log_entries, with_status
from quayside.loading.upserts import get_merge_scope_from_rows
from quayside.operators.audit import find_duplicate_keys
from quayside.operators.backlog import StoredBacklog
from quayside.operators.joins import split_by_candidate_keys
from quayside.operators.merge import latest_per_key, get_unmatched_rows, upsert
from quayside.operators.places import nowhere, with_row_positions
from quayside.session import run_in_parallel
from quayside.sources.csv_lines import is_valid
from quayside.storage.catalog import FOLDER_COLUMN, validate_name
from quayside.storage.checkpoints import materialize_with_stats, write_inside
from quayside.storage.dataset import Dataset
from quayside.storage.drafts import Transaction
from quayside.storage.folders import OwnedFolder, get_shared_folder
from quayside.storage.staging import StagingTable
from quayside.storage.turns import turn_in
from quayside.storage.versions import StreamBatch


class Loader:
    """Loads a feed's files into a dataset table, creating the table if needed.

    Every arrival is logged in ``<table>_log``, committed in the same transaction as the table. With
    ``keep_dead_letters``, details of failed upserts are also written to ``<table>_dead_letters``.

    Multiple loaders can write to a table concurrently, across processes. Staging runs in parallel
    and merges are serialized. A merge is retried if it still hits a write conflict.
    """

    def __init__(
        self,
        dataset: Dataset,
        table: str,
        feed: Feed = ORDERS,
        keep_dead_letters: bool = False,
    ):
        self.dataset = dataset
        self.table = table
        self.feed = feed
        self.keep_dead_letters = keep_dead_letters
        self.log_table = f"{table}_log"
        self.dead_letter_table = f"{table}_dead_letters"
        self.quarantine_table = f"{table}_quarantine"
        self._working = feed.under_working_names()

    def read(self) -> DataFrame:
        """Read the current version of the table."""
        return self.dataset.read(self.table)

    def has_log(self) -> bool:
        """Return whether the load log exists, meaning at least one load has run."""
        return self.log_table in self.dataset.tables()

    def read_log(self) -> DataFrame:
        """Read the load log, which records the outcome of every arrival."""
        return self.dataset.read(self.log_table)

    def upsert(
        self,
        arrivals_df: DataFrame,
        text_source: TextSource,
        batch: StreamBatch | None = None,
        renumber: bool = False,
    ) -> None:
        """Upsert files as if applied sequentially in arrival order. Rejected files change no rows.

        With ``renumber``, input sequence numbers start at 1 and are offset by the log's last
        sequence number at merge time, so concurrent runs never log the same number.
        """
        with self.staged(arrivals_df, text_source, batch and batch.stream) as staged:
            self._update(
                partial(self.merge, staged, text_source, renumber=renumber), batch
            )

    def append(self, arrivals_df: DataFrame, text_source: TextSource) -> None:
        """Append all rows from valid files without matching on keys."""
        with self.staged(arrivals_df, text_source) as staged:
            self._update(partial(self._append, staged))

    def upsert_valid_lines(
        self, arrivals_df: DataFrame, text_source: TextSource
    ) -> None:
        """Upsert the latest valid line per key and quarantine invalid lines. No file is rejected."""
        with self.staged(arrivals_df, text_source) as staged:
            self._update(partial(self._upsert_valid_lines, staged))

    @contextmanager
    def staged(
        self, arrivals_df: DataFrame, text_source: TextSource, stream: str | None = None
    ) -> Iterator[StagedFiles]:
        """Stage and validate files for the duration of the context (first phase of ``upsert``)."""
        with StagingTable(self.dataset, stream) as staging:
            yield stage_files(arrivals_df, text_source, staging.write, self._working)

    def merge(
        self,
        staged: StagedFiles,
        text_source: TextSource,
        txn: Transaction,
        renumber: bool = False,
    ) -> None:
        """Merge staged files into the table (second phase of ``upsert``).

        Call this directly to commit other changes in the same transaction.
        """
        txn.create(self.table, self.feed.table_schema, self.feed.key)
        key = self._working.key
        candidate_folders = txn.folders_near(
            self.table, self._as_stored(staged.lines.select(*key))
        )
        target_df = self._as_working(
            txn.read_with_folder(self.table, candidate_folders)
        )
        target_df = (
            with_row_positions(target_df) if candidate_folders else nowhere(target_df)
        )
        target_count = (
            txn.row_count(self.table)
            if candidate_folders == txn.folders(self.table)
            else None
        )
        loads_df = replace(
            staged, lines=with_row_positions(staged.lines)
        ).accepted_rows()
        with OwnedFolder(get_shared_folder(self.dataset.spark), "merge") as temp_folder:
            checkpoint_fn = partial(write_inside, temp_folder)
            backlog = StoredBacklog(
                target_df,
                loads_df,
                key,
                "arrival_seq",
                FOLDER_COLUMN,
                checkpoint_fn,
                target_count,
            )
            outcomes_df = with_status(staged.verdicts.rows, backlog.rejected_loads())
            outcomes_df = outcomes_df.join(backlog.inserts(), "arrival_seq", "left")
            side_tables = {}
            if self.keep_dead_letters:
                side_tables[self.dead_letter_table] = build_dead_letters(
                    staged, backlog, text_source
                )
            folders, (merged_df, retained_df) = (
                backlog.touched_parts,
                backlog.merged_parts(),
            )
            seq_offset = txn.counter(self.log_table) if renumber else 0
            self._write(
                txn,
                staged,
                folders,
                merged_df,
                outcomes_df,
                side_tables,
                retained_df,
                seq_offset,
            )

    def _update(
        self, update_fn: Callable[[Transaction], None], batch: StreamBatch | None = None
    ) -> None:
        lock_folder = self.dataset.folder / f"turns/{validate_name(self.table)}"
        with turn_in(lock_folder, self.dataset.patience):
            self.dataset.update(update_fn, batch)

    def _append(self, staged: StagedFiles, txn: Transaction) -> None:
        txn.create(self.table, self.feed.table_schema, self.feed.key)
        rows_inserted = when(col("accepted"), col("data_lines"))
        outcomes_df = with_status(staged.verdicts.rows).withColumn(
            "rows_inserted", rows_inserted
        )
        self._write(txn, staged, [], staged.accepted_rows(), outcomes_df, {})

    def _upsert_valid_lines(self, staged: StagedFiles, txn: Transaction) -> None:
        txn.create(self.table, self.feed.table_schema, self.feed.key)
        key = self._working.key
        order_by = ["arrival_seq", "line_no"]
        valid_df = staged.lines.filter(is_valid()).select(
            *self._working.table_columns, *order_by
        )
        lines_df = staged.lines.select(*order_by, "source_file", "line_text", "faults")
        # Deduplication sorts entire rows, so skip it for keys that occur only once.
        duplicates_df, unique_df = split_by_candidate_keys(
            valid_df, materialize_with_stats(find_duplicate_keys(valid_df, key)), key
        )
        latest_df = latest_per_key(
            duplicates_df, key, order_by, first_seq=F.min("arrival_seq")
        )
        batch = materialize_with_stats(
            latest_df.unionByName(unique_df.withColumn("first_seq", col("arrival_seq")))
        )
        candidate_folders = txn.folders_near(
            self.table, self._as_stored(batch.rows.select(*key))
        )
        existing_df = self._as_working(
            txn.read_with_folder(self.table, candidate_folders)
        )
        folders, target_df, retained_df = get_merge_scope_from_rows(
            existing_df, batch, key
        )
        insert_counts_df = (
            get_unmatched_rows(target_df, batch, key)
            .groupBy(col("first_seq").alias("arrival_seq"))
            .agg(count("*").alias("rows_inserted"))
        )
        accepted_df = staged.verdicts.rows.withColumns(
            {"accepted": lit(True), "data_lines": col("data_lines") - col("bad_lines")}
        )
        outcomes_df = with_status(accepted_df).join(
            insert_counts_df, "arrival_seq", "left"
        )
        side_tables = {self.quarantine_table: lines_df.filter(~is_valid())}
        self._write(
            txn,
            staged,
            folders,
            upsert(target_df, batch, key),
            outcomes_df,
            side_tables,
            retained_df,
        )

    def _write(
        self,
        txn: Transaction,
        staged: StagedFiles,
        folders: list[str],
        df: DataFrame,
        outcomes_df: DataFrame,
        side_tables: dict[str, DataFrame],
        retained_df: DataFrame | None = None,
        seq_offset: int = 0,
    ) -> None:
        """Rewrite ``folders`` with ``df`` and ``retained_df``; append to the log and side tables."""
        stats, df = staged.verdicts.figures, self._as_stored(df)
        retained_df, max_new_rows = (
            None if retained_df is None else self._as_stored(retained_df)
        ), stats["data_lines"]
        last_seq = max(txn.counter(self.log_table), stats["last_seq"] + seq_offset)
        txn.set_counter(self.log_table, last_seq)

        def append_entries(table: str, entries_df: DataFrame) -> None:
            txn.append(
                table,
                entries_df.withColumn("arrival_seq", col("arrival_seq") + seq_offset),
            )

        run_in_parallel(
            self.dataset.spark,
            lambda: txn.rewrite(
                self.table, folders, df, new_rows=max_new_rows, kept=retained_df
            ),
            lambda: append_entries(
                self.log_table,
                build_log_entries(outcomes_df, txn.row_count(self.table)),
            ),
            *(
                partial(append_entries, *side_table)
                for side_table in side_tables.items()
            ),
        )

    def _as_working(self, df: DataFrame) -> DataFrame:
        return _rename_columns(df, dict(zip(self.feed.columns, self._working.columns)))

    def _as_stored(self, df: DataFrame) -> DataFrame:
        return _rename_columns(df, dict(zip(self._working.columns, self.feed.columns)))


def _rename_columns(df: DataFrame, column_mapping: dict[str, str]) -> DataFrame:
    return df.toDF(*(column_mapping.get(name, name) for name in df.columns))
