"""Load files from a landing folder in full, incrementally or by name."""

from collections.abc import Callable, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit

from quayside.functions.times import utc_now
from quayside.loading.loader import Loader
from quayside.loading.upserts import upsert_batch
from quayside.operators.merge import get_unmatched_rows
from quayside.operators.running import row_count, with_running_aggregates
from quayside.session import run_in_parallel
from quayside.sources.landing import LandingFolder
from quayside.sources.text_files import TextFiles
from quayside.storage.checkpoints import materialize_with_stats
from quayside.storage.drafts import Transaction

# Columns that identify a file version.
FILE_VERSION_COLUMNS = ["modified_at", "size_bytes"]


class _StateTable(NamedTuple):
    """A table tracking the last load per key, and the columns compared to detect changes."""

    table: str
    key: list[str]
    stored: list[str]
    compared: list[str]


class FolderLoader:
    """Loads the files under ``path`` through a ``Loader``.

    A file's ``source_file`` is ``address`` followed by its relative path, and defaults to its
    actual location. Its ``loaded_at`` is read from ``clock`` when the load starts. Listed files
    are applied in modification time order. If ``deliveries_df`` provides ``arrival_seq`` and
    ``arrived_at`` for a ``source_file``, those take precedence, and files without a delivery record
    are applied last. Files without a ``.csv`` extension are logged as skipped.
    """

    def __init__(
        self,
        loader: Loader,
        path: str,
        address: str | None = None,
        deliveries_df: DataFrame | None = None,
        clock: Callable[[], datetime] = utc_now,
    ):
        self.loader = loader
        self.landing = LandingFolder(loader.dataset.spark, path)
        self.version_table = f"{loader.table}_file_versions"
        self.notice_table = f"{loader.table}_notices"
        self._address = f"{self.landing.folder.path}/" if address is None else address
        self._deliveries = deliveries_df
        self._clock = clock

    def load(self) -> None:
        """Upsert every file currently in the folder, including previously loaded files."""
        text_source = self._as_arrivals(self.landing.list_files(), ["modified_at"])
        self.loader.upsert(text_source.files.rows, text_source, renumber=True)

    def load_file(self, object_name: str) -> None:
        """Upsert a single file by its relative path. A missing file is logged as failed."""
        file_df = self.landing.spark.range(0, 1, 1, 1).select(
            lit(object_name).alias("object_name")
        )
        text_source = self._as_arrivals(file_df, [])
        self.loader.upsert(text_source.files.rows, text_source, renumber=True)

    def load_changes(
        self,
        listing_df: DataFrame | None = None,
        write_once: bool = False,
        stream: str | None = None,
    ) -> None:
        """Upsert files that are new or modified since this method last processed them.

        Changes are detected by modification time and size, unless ``write_once`` is set.
        Rejected versions are not retried. ``listing_df`` is an optional precomputed folder listing.
        """
        files_df = self._addressed(
            self.landing.list_files() if listing_df is None else listing_df
        )
        compare_columns = [] if write_once else FILE_VERSION_COLUMNS
        state = _StateTable(
            self.version_table, ["source_file"], FILE_VERSION_COLUMNS, compare_columns
        )
        self._load_unseen(files_df, ["modified_at"], state, stream)

    def load_notified(
        self, notifications_df: DataFrame, stream: str | None = None
    ) -> None:
        """Upsert the current contents of ``object_name`` for each unprocessed ``notice_id``.

        Notifications are ordered by ``published_at`` and ID. A missing file is logged as failed.
        """
        state = _StateTable(self.notice_table, ["notice_id"], [], [])
        self._load_unseen(
            notifications_df, ["published_at", "notice_id"], state, stream
        )

    def _load_unseen(
        self,
        files_df: DataFrame,
        order_by: Sequence[str],
        state: _StateTable,
        stream: str | None,
    ) -> None:
        """Load files that are not yet in the state table and record them there.

        Both writes share a transaction, so each file is loaded exactly once despite crashes,
        retries or concurrent loaders.
        """
        candidates = materialize_with_stats(files_df)

        def load(txn: Transaction) -> None:
            txn.create_for(
                state.table, files_df.select(*state.key, *state.stored), state.key
            )
            pending = candidates
            if txn.folders(state.table):
                processed_df = txn.read_near(state.table, candidates.rows)
                pending = materialize_with_stats(
                    get_unmatched_rows(
                        processed_df, candidates, state.key + state.compared
                    )
                )
            if pending.count or not txn.has(self.loader.log_table):
                text_source = self._as_arrivals(pending.rows, order_by)
                with self.loader.staged(
                    text_source.files.rows, text_source, stream
                ) as staged:
                    run_in_parallel(
                        self.landing.spark,
                        lambda: self.loader.merge(
                            staged, text_source, txn, renumber=True
                        ),
                        lambda: upsert_batch(txn, state.table, pending, state.key),
                    )

        self.loader.dataset.update(load)

    def _as_arrivals(self, files_df: DataFrame, order_by: Sequence[str]) -> TextFiles:
        """Assign each file an ``arrival_seq`` starting at 1, ``source_file`` and ``arrived_at``."""
        files_df = self._addressed(files_df)
        order_by = [*order_by, "object_name"]
        arrived_at = lit(self._clock())
        if self._deliveries is not None:
            deliveries_df = self._deliveries.select(
                "source_file", "arrival_seq", "arrived_at"
            )
            files_df = files_df.join(deliveries_df, "source_file", "left")
            files_df = files_df.withColumn("unrecorded", col("arrival_seq").isNull())
            order_by = ["unrecorded", "arrival_seq", *order_by]
            arrived_at = coalesce("arrived_at", arrived_at)
        arrivals_df = with_running_aggregates(
            files_df, [], order_by, before={"ahead": row_count()}
        ).select(
            (col("ahead") + 1).alias("arrival_seq"),
            col("object_name").alias("upload_id"),
            "object_name",
            "source_file",
            *(["size_bytes"] if "size_bytes" in files_df.columns else []),
            arrived_at.alias("arrived_at"),
        )
        return TextFiles(self.landing.folder, arrivals_df)

    def _addressed(self, files_df: DataFrame) -> DataFrame:
        return files_df.withColumn(
            "source_file", concat(lit(self._address), "object_name")
        )
