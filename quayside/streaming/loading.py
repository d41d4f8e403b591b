"""Streaming ingestion driven by file arrivals, raw storage events or a watched folder."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from quayside.loading.files import prune_lines_by_upload_range
from quayside.loading.folders import FolderLoader
from quayside.loading.loader import Loader
from quayside.sources.notices import WATCHED_BUCKET, extract_object_names
from quayside.storage.versions import StreamBatch
from quayside.streaming.batches import start_stream


def start_loading(
    loader: Loader,
    arrivals_df: DataFrame,
    read_lines: Callable[[], DataFrame],
    interval: str | None = None,
    after_batch: Callable[[StreamBatch], None] | None = None,
) -> StreamingQuery:
    """Upsert the file for each arrival event. Events must be ordered by ``arrival_seq``.

    Files are not deduplicated by name, so a file that arrives again is reloaded. An invalid file
    is logged and never retried; only a system failure stops the stream.

    ``read_lines`` is called for every batch, so that it picks up the contents of new uploads.
    ``after_batch`` is called after a batch is committed to the table, before it is checkpointed.
    """

    def load_batch(batch_df: DataFrame, batch: StreamBatch) -> None:
        if not loader.dataset.refresh().includes(batch):
            loader.upsert(
                batch_df, prune_lines_by_upload_range(batch_df, read_lines()), batch
            )
        if after_batch:
            after_batch(batch)

    return start_stream(
        arrivals_df, loader.dataset, f"{loader.table}_arrivals", load_batch, interval
    )


def start_notified_loading(
    folder_loader: FolderLoader,
    events_df: DataFrame,
    bucket: str = WATCHED_BUCKET,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert the file referenced by each raw storage event for a completed upload.

    The folder of ``folder_loader`` holds the objects of ``bucket``. Only referenced files are read.
    A new event for the same file name reloads it, but redelivered events are deduplicated.
    """

    def load_batch(batch_df: DataFrame, batch: StreamBatch) -> None:
        folder_loader.load_notified(
            extract_object_names(batch_df, bucket), batch.stream
        )

    loader = folder_loader.loader
    return start_stream(
        events_df, loader.dataset, f"{loader.table}_notices", load_batch, interval
    )


def start_watching(
    folder_loader: FolderLoader, write_once: bool = False, interval: str | None = None
) -> StreamingQuery:
    """Watch a folder and upsert each new file, regardless of timestamp, and each modified file.

    With ``write_once``, each file name is loaded at most once. The load history is stored alongside
    the table, so a restart picks up only the files that arrived in the meantime.
    """

    def load_batch(batch_df: DataFrame, batch: StreamBatch) -> None:
        folder_loader.load_changes(batch_df, write_once, batch.stream)

    loader = folder_loader.loader
    files_df = folder_loader.landing.stream_files()
    return start_stream(
        files_df, loader.dataset, f"{loader.table}_landing", load_batch, interval
    )
