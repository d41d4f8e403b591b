"""Batch and streaming listings of a landing folder, with support for arbitrary file names.

Spark's file source silently skips names starting with ``_`` or ``.``, fails on names containing a
colon, and never reprocesses a path when streaming. The executors therefore list the folder directly.
"""

import time
from collections.abc import Callable

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, timestamp_micros
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from quayside.storage.folders import Folder

LISTING_SCHEMA = (
    "object_name string, size_bytes bigint, modified_micros bigint, is_folder boolean"
)
STREAM_FORMAT = "quayside_landing"


class LandingFolder:
    """A folder tree for incoming files. Each file's ``object_name`` is its relative path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)

    def list_files(self) -> DataFrame:
        """List all files with their ``object_name``, ``size_bytes`` and ``modified_at``."""
        root = self.spark.range(0, 1, 1, 1).selectExpr(
            "'' AS object_name",
            "0L AS size_bytes",
            "0L AS modified_micros",
            "true AS is_folder",
        )
        return self._files_below(
            root.mapInArrow(self._opener(recursive=False), LISTING_SCHEMA)
        )

    def stream_files(self) -> DataFrame:
        """Return a stream in which each micro-batch is a full ``list_files`` snapshot."""
        self.spark.dataSource.register(_make_listing_source())
        top_level = self.spark.readStream.format(STREAM_FORMAT).load(
            uri=self.folder.uri
        )
        return self._files_below(top_level)

    def _files_below(self, top_level: DataFrame) -> DataFrame:
        """Distribute the top two folder levels across tasks, then list each subtree recursively."""
        entries = top_level
        num_partitions = self.spark.sparkContext.defaultParallelism
        for recursive in (False, True):
            repartitioned = entries.repartition(num_partitions, "object_name")
            entries = repartitioned.mapInArrow(self._opener(recursive), LISTING_SCHEMA)
        modified_at = timestamp_micros("modified_micros").alias("modified_at")
        return entries.filter(~col("is_folder")).select(
            "object_name", "size_bytes", modified_at
        )

    def _opener(self, recursive: bool) -> Callable:
        """Build a ``mapInArrow`` function that replaces each folder row with its entries."""
        uri = self.folder.uri
        list_entries = _make_folder_lister()

        def expand_folders(batches):
            for batch in batches:
                yield batch.filter(
                    [not is_folder for is_folder in batch[3].to_pylist()]
                )
                for name in batch[0].filter(batch[3]).to_pylist():
                    yield pa.record_batch(
                        list_entries(uri, name, recursive), schema=batch.schema
                    )

        return expand_folders


def _make_folder_lister() -> Callable[[str, str, bool], list[list]]:
    """Build a function that lists folder entries as columns, nested so it is pickled by value."""

    def list_entries(uri: str, folder: str, recursive: bool) -> list[list]:
        fs, root = arrow_fs.FileSystem.from_uri(uri)
        root = root.rstrip("/")
        entries = fs.get_file_info(
            arrow_fs.FileSelector(f"{root}/{folder}", recursive=recursive)
        )
        return [
            [info.path[len(root) + 1 :] for info in entries],
            [info.size or 0 for info in entries],
            [(info.mtime_ns or 0) // 1000 for info in entries],
            [info.type == arrow_fs.FileType.Directory for info in entries],
        ]

    return list_entries


def _make_listing_source() -> type[DataSource]:
    """Build a streaming source that lists a folder's top-level entries on every trigger."""
    list_entries = _make_folder_lister()

    class ListingStreamReader(DataSourceStreamReader):
        def __init__(self, uri: str):
            self._uri = uri

        def initialOffset(self):
            return {"looked_at": 0}

        def latestOffset(self):
            return {"looked_at": time.time_ns()}

        def partitions(self, start, end):
            return [InputPartition(None)]

        def read(self, partition):
            return zip(*list_entries(self._uri, "", False))

    class ListingDataSource(DataSource):
        @classmethod
        def name(cls):
            return STREAM_FORMAT

        def schema(self):
            return LISTING_SCHEMA

        def streamReader(self, schema):
            return ListingStreamReader(self.options["uri"])

    return ListingDataSource
