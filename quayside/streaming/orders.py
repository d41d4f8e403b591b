"""Streaming jobs over staged rows, which may be late, out of order or duplicated."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from quayside.feed import ORDERS, Feed
from quayside.loading.upserts import get_merge_scope, upsert_latest
from quayside.operators.audit import summarize_by_file
from quayside.operators.joins import semi_join, anti_join
from quayside.operators.merge import ranks_higher, compute_row_changes, upsert
from quayside.operators.previews import LOAD_ORDER, deduplicate_loads
from quayside.operators.totals import update_totals, compute_weighted_totals
from quayside.session import run_in_parallel
from quayside.storage.checkpoints import (
    MaterializedFrame,
    checkpoint,
    materialize_with_stats,
)
from quayside.storage.dataset import Dataset
from quayside.storage.drafts import Transaction
from quayside.storage.versions import StreamBatch
from quayside.streaming.batches import start_stream

FILE_KEY = ["source_file"]
FILE_DAY_KEY = [*FILE_KEY, "order_date"]


def start_latest_rows(
    dataset: Dataset,
    table: str,
    staged: DataFrame,
    feed: Feed = ORDERS,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert the latest row per key, by load order, into ``table``. Stale rows are ignored."""

    def process_batch(batch_df: DataFrame, batch: StreamBatch) -> None:
        batch_df = batch_df.select(*feed.table_columns, *LOAD_ORDER)
        dataset.update(
            lambda txn: upsert_latest(txn, table, batch_df, feed.key, LOAD_ORDER), batch
        )

    return start_stream(staged, dataset, table, process_batch, trigger_interval)


class FileSummaryService:
    """Updates an order table and its per-file summary in the same transaction.

    Unlike a count, a minimum cannot be retracted when its row is overwritten. The service therefore
    maintains row counts per file and order date, and derives the summary from those counts rather
    than from the order table. A micro-batch rewrites only the buckets of the affected files.
    """

    def __init__(self, dataset: Dataset, table: str):
        self.dataset = dataset
        self.table = table
        self.count_table = f"{table}_file_days"
        self.summary_table = f"{table}_file_summary"

    def create_tables(self, orders: DataFrame) -> None:
        """Seed the tables from ``orders`` unless they exist. Staged rows always take precedence."""
        seed_orders = orders.withColumns(
            {name: lit(None).cast("bigint") for name in LOAD_ORDER}
        )

        def create_if_missing(txn: Transaction) -> None:
            if not txn.has(self.table):
                txn.create_for(self.table, seed_orders, ORDERS.key)
                self._write(
                    txn, [], seed_orders, compute_weighted_totals(orders, FILE_DAY_KEY)
                )

        self.dataset.update(create_if_missing)

    def start(
        self, staged: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the streaming query that upserts staged rows and updates the summary."""
        return start_stream(
            staged, self.dataset, self.table, self._handle, trigger_interval
        )

    def _handle(self, batch_df: DataFrame, batch: StreamBatch) -> None:
        key = ORDERS.key
        is_newer = ranks_higher(LOAD_ORDER)
        latest = materialize_with_stats(deduplicate_loads(batch_df))

        def merge(txn: Transaction) -> None:
            folders, target, retained = get_merge_scope(txn, self.table, latest, key)
            deltas = compute_weighted_totals(
                compute_row_changes(target, latest, key, is_newer), FILE_DAY_KEY
            )
            self._write(
                txn, folders, upsert(target, latest, key, is_newer), deltas, retained
            )

        self.dataset.update(merge, batch)

    def _write(
        self,
        txn: Transaction,
        folders: list[str],
        orders: DataFrame,
        deltas: DataFrame,
        retained: DataFrame | None = None,
    ) -> None:
        run_in_parallel(
            self.dataset.spark,
            lambda: txn.rewrite(self.table, folders, orders, kept=retained),
            lambda: self._adjust_summary(txn, materialize_with_stats(deltas)),
        )

    def _adjust_summary(self, txn: Transaction, deltas: MaterializedFrame) -> None:
        txn.create_for(self.count_table, deltas.rows, FILE_KEY)
        count_folders = txn.folders_near(self.count_table, deltas.rows)
        previous_counts = txn.read(self.count_table, count_folders)
        counts = checkpoint(update_totals(previous_counts, deltas.rows, FILE_DAY_KEY))
        recomputed = summarize_by_file(
            semi_join(counts, deltas, FILE_KEY), weight="row_count"
        )

        txn.create_for(self.summary_table, recomputed, FILE_KEY)
        summary_folders = txn.folders_near(self.summary_table, deltas.rows)
        unaffected = anti_join(
            txn.read(self.summary_table, summary_folders), deltas, FILE_KEY
        )
        summary = unaffected.unionByName(recomputed)
        run_in_parallel(
            self.dataset.spark,
            lambda: txn.rewrite(self.count_table, count_folders, counts),
            lambda: txn.rewrite(self.summary_table, summary_folders, summary),
        )
