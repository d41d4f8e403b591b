"""Streaming queries that apply micro-batches to a dataset's tables."""

import json
from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from quayside.storage.dataset import Dataset
from quayside.storage.staging import drop_abandoned_staging
from quayside.storage.versions import StreamBatch

BatchHandler = Callable[[DataFrame, StreamBatch], None]


def start_stream(
    stream_df: DataFrame,
    dataset: Dataset,
    name: str,
    handler: BatchHandler,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query, resuming from the dataset's checkpoint for this stream name.

    ``interval`` sets a processing-time trigger, such as ``"30 seconds"``. Without it, the query
    processes all available data and stops. After a crash Spark replays the last batch; ``handler``
    passes the batch to ``Dataset.update``, which skips it if already applied. If the stream's
    checkpoint has been lost, the update fails with ``StreamReset``.
    """
    checkpoint_folder = dataset.folder / f"progress/{name}"
    get_query_id = cache(
        lambda: json.loads(checkpoint_folder.read_text("metadata"))["id"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        drop_abandoned_staging(dataset, name)
        handler(batch_df, StreamBatch(name, batch_id, get_query_id()))

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.queryName(f"{dataset.name}_{name}")
        .outputMode("update")
        .foreachBatch(process_batch)
        .option("checkpointLocation", checkpoint_folder.path)
        .trigger(**trigger)
        .start()
    )
