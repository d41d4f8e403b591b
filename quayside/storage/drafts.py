"""Transactions that hold uncommitted changes to a dataset's tables."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Sequence
from typing import TYPE_CHECKING

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import coalesce, col, count, expr, lit, raise_error
from pyspark.sql.types import StructField, StructType

from quayside.session import run_in_parallel
from quayside.storage import buckets
from quayside.storage.catalog import FOLDER_COLUMN, validate_name
from quayside.storage.folders import OwnedFolder
from quayside.storage.versions import StreamBatch, Version

if TYPE_CHECKING:
    from quayside.storage.dataset import Dataset

# Number of write tasks that share an output folder in a table without a key.
TASKS_PER_FOLDER = 16
# Files that average fewer rows than this are compacted when their folders are rewritten.
MIN_ROWS_PER_FILE = 25_000
# Partition column for writes. Not a valid declared column name, so it cannot collide with one.
SPLIT_COLUMN = "part-of-table"
# A write is committed once a version lists it, so no _SUCCESS marker is needed.
SUCCESS_MARKER_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
# About as fast as Spark's default codec, with much smaller files for merges to rewrite.
COMPRESSION = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}


class Transaction:
    """A set of uncommitted changes. Reads see the snapshot from when the transaction began.

    It conflicts only with changes to data it has read, so append-only writers never conflict.
    """

    def __init__(self, dataset: Dataset, base: Version):
        self._dataset = dataset
        self._base = base
        self._read: set[str] = set()
        self._created: dict[str, dict] = {}
        self._added: dict[str, list[str]] = defaultdict(list)
        self._removed: set[str] = set()
        self._gained_rows: Counter[str] = Counter()
        self._counters: dict[str, int] = {}
        self._forgotten: set[str] = set()
        self._written: list[OwnedFolder] = []

    def has(self, table: str) -> bool:
        """Return whether the table exists in the snapshot or was created in this transaction."""
        if table not in self._base.definitions:
            self._read.add(table)
        return table in self._base.definitions or table in self._created

    def create(
        self,
        table: str,
        schema: StructType,
        key: Sequence[str] = (),
        description: str | None = None,
    ) -> None:
        """Create an empty table if it does not exist. Non-nullable fields are required.

        If ``key`` is given, the table is bucketed by it. The key need not be unique.
        """
        if not self.has(validate_name(table)):
            if missing := set(key).difference(schema.names):
                raise ValueError(
                    f"the key of {table} has unknown columns: {sorted(missing)}"
                )
            (self._dataset.folder / f"tables/{table}").make()
            self._dataset.entry(table).check(schema)
            self._created[table] = {
                "schema": schema.jsonValue(),
                "key": list(key),
                "description": description,
            }

    def create_for(self, table: str, df: DataFrame, key: Sequence[str] = ()) -> None:
        """Like ``create``, using the schema of ``df`` with every column nullable."""
        if not self.has(table):
            fields = [StructField(field.name, field.dataType) for field in df.schema]
            self.create(table, StructType(fields), key)

    def key(self, table: str) -> list[str]:
        """Return the table's bucketing columns, if any."""
        return self._definition(table)["key"]

    def folders(self, table: str) -> list[str]:
        """Return the table's data folders."""
        self._read.add(table)
        return self._base.folders.get(table, [])

    def folders_near(self, table: str, keys: DataFrame) -> list[str]:
        """Return the folders that may contain any of the keys, without scanning the table.

        Bucket pruning requires the bucketing columns in ``keys``; otherwise all folders match.
        """
        folders = self.folders(table)
        if (
            not folders
            or not self.key(table)
            or not set(self.key(table)) <= set(keys.columns)
        ):
            return folders
        schema = self._schema(table)
        typed_keys_df = keys.select(
            *(_cast_column(schema[name]) for name in self.key(table))
        )
        return buckets.prune_folders_by_keys(folders, typed_keys_df)

    def row_count(self, table: str) -> int:
        """Return the table's row count from the metadata recorded at write time."""
        self._read.add(table)
        return self._base.row_counts.get(table, 0)

    def counter(self, name: str) -> int:
        """Return a counter's value (initially 0). A concurrent update to it causes a conflict."""
        return self._counters.setdefault(name, self._base.counters.get(name, 0))

    def set_counter(self, name: str, value: int) -> None:
        """Set a counter's value."""
        self._counters[name] = value

    def forget_stream(self, stream_name: str) -> None:
        """Clear the record of a stream's applied batches."""
        self._forgotten.add(stream_name)

    def read(self, table: str, folders: Sequence[str] | None = None) -> DataFrame:
        """Read the table, optionally restricted to the given folders."""
        return self.read_with_folder(table, folders).drop(FOLDER_COLUMN)

    def read_near(self, table: str, keys: DataFrame) -> DataFrame:
        """Read the folders that may contain any of the keys; see ``folders_near``."""
        return self.read(table, self.folders_near(table, keys))

    def read_with_folder(
        self, table: str, folders: Sequence[str] | None = None
    ) -> DataFrame:
        """Like ``read``, with each row's folder in ``FOLDER_COLUMN``."""
        all_folders = self.folders(table)
        if table in self._created:
            schema = self._schema(table).add(FOLDER_COLUMN, "string")
            null_columns = (lit(None).cast(f.dataType).alias(f.name) for f in schema)
            return self._dataset.spark.range(1).select(*null_columns).filter("false")
        return self._dataset.entry(table).read_folders(
            all_folders if folders is None else folders
        )

    def append(self, table: str, df: DataFrame, new_rows: int = 0) -> None:
        """Append rows to the table."""
        self.rewrite(table, [], df, new_rows=new_rows)

    def replace(
        self,
        table: str,
        df: DataFrame,
        partition_by: str | None = None,
        sort_by: Sequence[str] = (),
    ) -> None:
        """Overwrite the entire table with ``df``."""
        self.rewrite(table, self.folders(table), df, partition_by, sort_by)

    def rewrite(
        self,
        table: str,
        folders: Sequence[str],
        df: DataFrame,
        partition_by: str | None = None,
        sort_by: Sequence[str] = (),
        new_rows: int = 0,
        kept: DataFrame | None = None,
    ) -> None:
        """Replace the given folders with ``df``, creating the table if needed.

        ``partition_by`` names an extra column of ``df``; each value is written to its own folder.
        ``new_rows`` estimates the table's growth, so enough buckets are allocated up front.
        ``kept`` holds rows carried over directly from the replaced folders. They are already
        bucketed, so they are written back without a shuffle.
        """
        self.create_for(table, df.drop(partition_by or SPLIT_COLUMN))
        if partition_by is None:
            partition_by = SPLIT_COLUMN
            folders, df = self._split(table, folders, df, new_rows, kept)
        elif kept is not None:
            df = df.unionByName(kept)
        df = df.select(
            *(_enforce_column_schema(table, field) for field in self._schema(table)),
            partition_by,
        )
        if sort_by:
            df = df.sortWithinPartitions(partition_by, *sort_by)

        output = OwnedFolder(self._dataset.folder / f"tables/{table}", "write")
        self._written.append(output)
        observation = Observation()
        writer = df.observe(observation, count("*").alias("rows")).write.partitionBy(
            partition_by
        )
        writer = writer.options(**COMPRESSION)
        _, replaced_count = run_in_parallel(
            self._dataset.spark,
            lambda: writer.option(SUCCESS_MARKER_OPTION, False).parquet(output.path),
            lambda: self._count(table, folders),
        )
        partitions = output.subfolders()
        self._gained_rows[table] += (
            observation.get["rows"] if partitions else 0
        ) - replaced_count
        self._added[table] += [f"{output.name}/{partition}" for partition in partitions]
        self._removed.update(folders)

    def is_empty(self) -> bool:
        """Return whether committing would be a no-op."""
        return not (self._created or self._written or self._counters or self._forgotten)

    def on_top_of(self, latest: Version, batch: StreamBatch | None) -> Version | None:
        """Rebase onto ``latest``; return the next version, or None on conflict or batch replay."""
        base = self._base
        if (
            any(
                latest.folders.get(table) != base.folders.get(table)
                for table in self._read
            )
            or any(
                latest.counters.get(name) != base.counters.get(name)
                for name in self._counters
            )
            or latest.includes(batch)
        ):
            return None
        folders = dict(latest.folders)
        row_counts = dict(latest.row_counts)
        for table in {*self._created, *self._added}:
            retained = [
                folder
                for folder in folders.get(table, [])
                if folder not in self._removed
            ]
            folders[table] = retained + self._added[table]
            row_counts[table] = row_counts.get(table, 0) + self._gained_rows[table]
        applied_batches = {batch.stream: batch} if batch else {}
        return Version(
            latest.number + 1,
            latest.definitions | self._created,
            folders,
            row_counts,
            latest.counters | self._counters,
            latest.batches | dict.fromkeys(self._forgotten) | applied_batches,
        )

    def discard(self) -> None:
        """Delete the folders written by this transaction."""
        for folder in self._written:
            folder.remove()

    def _split(
        self,
        table: str,
        to_replace: Sequence[str],
        df: DataFrame,
        new_rows: int,
        kept: DataFrame | None,
    ) -> tuple[Sequence[str], DataFrame]:
        """Add ``SPLIT_COLUMN`` and include fragmented buckets in the write to compact them."""
        if kept is not None and (
            not self.key(table) or self._has_small_files(table, to_replace)
        ):
            df, kept = df.unionByName(kept), None
        if not self.key(table):
            task_group = expr(f"spark_partition_id() div {TASKS_PER_FOLDER}")
            return to_replace, df.withColumn(SPLIT_COLUMN, task_group)
        schema = self._schema(table)
        removed = self._removed.union(to_replace)
        retained = (
            folder
            for folder in self._base.folders.get(table, [])
            if folder not in removed
        )
        df = df.select(*map(_cast_column, schema))
        if to_compact := buckets.find_folders_to_compact(retained):
            to_replace = [*to_replace, *to_compact]
            df = df.union(self.read(table, to_compact))
        num_buckets = buckets.compute_bucket_count(
            self._base.row_counts.get(table, 0) + new_rows
        )
        bucket = buckets.bucket_label(self.key(table), num_buckets)
        # Rebalancing gives a small bucket one file and spreads a large one over many tasks.
        df = df.withColumn(SPLIT_COLUMN, bucket).hint("rebalance", col(SPLIT_COLUMN))
        if kept is not None:
            df = df.union(
                kept.select(*map(_cast_column, schema)).withColumn(SPLIT_COLUMN, bucket)
            )
        return to_replace, df

    def _has_small_files(self, table: str, folders: Sequence[str]) -> bool:
        num_files = self._dataset.count_files(table, folders)
        min_rows = num_files * MIN_ROWS_PER_FILE
        return (
            self.row_count(table) < min_rows or self._count(table, folders) < min_rows
        )

    def _count(self, table: str, folders: Sequence[str]) -> int:
        if not folders:
            return 0
        if set(folders) == set(self.folders(table)):
            return self.row_count(table)
        return self.read(table, folders).count()

    def _definition(self, table: str) -> dict:
        return self._created.get(table) or self._base.definitions[table]

    def _schema(self, table: str) -> StructType:
        return StructType.fromJson(self._definition(table)["schema"])


def _cast_column(column: StructField) -> Column:
    return expr(
        f"CAST(`{column.name}` AS {column.dataType.simpleString()}) AS `{column.name}`"
    )


def _enforce_column_schema(table: str, column: StructField) -> Column:
    """Cast the column to its declared type and enforce NOT NULL on write, as Parquet does not."""
    if column.nullable:
        return _cast_column(column)
    null_error = raise_error(f"{table}.{column.name} is required")
    return coalesce(_cast_column(column), null_error).alias(column.name)
