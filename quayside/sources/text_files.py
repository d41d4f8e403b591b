"""Read the files listed in a DataFrame as numbered lines.

Spark's built-in readers need all paths on the driver, treat them as globs and skip some names.
This reader keeps the paths on the executors and divides large files into splits read in parallel.
"""

import errno
import io
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs as arrow_fs
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    explode,
    greatest,
    is_valid_utf8,
    lit,
    make_valid_utf8,
    posexplode,
    sequence,
    when,
    zeroifnull,
)

from quayside.sources.csv_lines import ENCODING_ERROR, MISSING_FILE_ERROR
from quayside.storage.checkpoints import MaterializedFrame, materialize_with_stats
from quayside.storage.folders import Folder
from quayside.workers import distribute_package

# Splits are sized to use every core, within these bounds.
MIN_SPLIT_BYTES = 512 * 1024
MAX_SPLIT_BYTES = 16 * 1024 * 1024
SPLITS_PER_TASK = 8
# Estimated cost of opening a file, as the number of bytes that could be read in the same time.
FILE_OPEN_COST_BYTES = 16 * 1024
SPLIT_COLUMNS = ["upload_id", "piece_start", "piece_end"]


class TextFiles:
    """Reader for the paths, relative to ``root``, in the ``upload_id`` column of ``files``.

    ``files`` is materialized with all its columns, adding ``size_bytes`` if it is missing.
    """

    def __init__(self, root: Folder, files: DataFrame):
        distribute_package(files.sparkSession)
        self._uri = root.uri
        if "size_bytes" not in files.columns:
            repartitioned = files.repartition(
                files.sparkSession.sparkContext.defaultParallelism
            )
            files = repartitioned.withColumn("size_bytes", self._sizes()("upload_id"))
        size = zeroifnull("size_bytes")
        self.files: MaterializedFrame = materialize_with_stats(
            files,
            work=zeroifnull(F.sum(size + FILE_OPEN_COST_BYTES)),
            largest=F.max(size),
        )

    def lines_of(self, arrivals: DataFrame) -> DataFrame:
        """Read a subset of the files, each with a unique ``arrival_seq``, as one row per line.

        Adds ``line_no``, ``line_text`` and ``read_fault``, which is set for invalid UTF-8. A
        missing file or a path outside the root yields a single data line with a ``read_fault``.
        """
        cost_bytes = self.files.figures["work"]
        cores = arrivals.sparkSession.sparkContext.defaultParallelism
        split_bytes = min(
            MAX_SPLIT_BYTES, max(MIN_SPLIT_BYTES, -(-cost_bytes // cores))
        )
        num_splits = -(-cost_bytes // split_bytes)
        num_tasks = max(1, min(cores, num_splits), num_splits // SPLITS_PER_TASK)

        last_byte = greatest(col("size_bytes") - 1, lit(0))
        split_starts = sequence(lit(0).cast("long"), last_byte, lit(split_bytes))
        split_end = col("piece_start") + split_bytes
        splits = arrivals.withColumn("piece_start", explode(split_starts))
        splits = splits.withColumn("piece_end", when(split_end <= last_byte, split_end))
        line_offset = lit(0)
        if (self.files.figures["largest"] or 0) > split_bytes:
            line_count = self._line_counts()(*SPLIT_COLUMNS)
            splits = splits.repartition(num_tasks).withColumn("piece_lines", line_count)
            file_window = Window.partitionBy("arrival_seq").orderBy("piece_start")
            line_offset = F.sum("piece_lines").over(file_window) - col("piece_lines")
        splits = splits.withColumn(
            "lines_before", line_offset.cast("long")
        ).repartition(num_tasks)

        with_lines = splits.withColumn("raw_lines", lit(None).cast("array<binary>"))
        split_contents = splits.mapInArrow(self._reader(), with_lines.schema)
        raw = col("raw").cast("string")
        error = when(raw.isNull(), MISSING_FILE_ERROR).when(
            ~is_valid_utf8(raw), ENCODING_ERROR
        )
        return split_contents.select(
            "*", posexplode("raw_lines").alias("place", "raw")
        ).select(
            *arrivals.columns,
            (col("lines_before") + col("place") + 1).alias("line_no"),
            coalesce(make_valid_utf8(raw), lit(MISSING_FILE_ERROR)).alias("line_text"),
            error.alias("read_fault"),
        )

    def _sizes(self) -> Callable[..., Column]:
        uri = self._uri

        def get_file_sizes(names: pa.Array) -> pa.Array:
            return pa.array(
                list(map(_ExecutorFolder(uri).size_of, names.to_pylist())), pa.int64()
            )

        return arrow_udf(get_file_sizes, "long")

    def _line_counts(self) -> Callable[..., Column]:
        uri = self._uri

        def count_lines(*columns: pa.Array) -> pa.Array:
            root = _ExecutorFolder(uri)
            splits = zip(*(column.to_pylist() for column in columns))
            # Skip each file's last split, since no line offset depends on its count.
            chunks = (
                end and root.read(name, start, end) for name, start, end in splits
            )
            return pa.array(
                [(chunk or b"").count(b"\n") for chunk in chunks], pa.int64()
            )

        return arrow_udf(count_lines, "long")

    def _reader(self) -> Callable:
        uri = self._uri

        def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            root = _ExecutorFolder(uri)
            for batch in batches:
                columns = (batch[name].to_pylist() for name in SPLIT_COLUMNS)
                chunks, buffered_bytes = [], 0
                for num_read, split in enumerate(zip(*columns), start=1):
                    chunks.append(root.read(*split))
                    buffered_bytes += len(chunks[-1] or b"")
                    if buffered_bytes >= MIN_SPLIT_BYTES or num_read == batch.num_rows:
                        splits = batch[num_read - len(chunks) : num_read]
                        yield splits.append_column("raw_lines", _split_lines(chunks))
                        chunks, buffered_bytes = [], 0

        return read_splits


class _ExecutorFolder:
    """Executor-side access to the files in a folder."""

    def __init__(self, uri: str):
        self._files, path = arrow_fs.FileSystem.from_uri(uri)
        self._path = path.rstrip("/")

    def size_of(self, name: str) -> int | None:
        """Return the file size in bytes, or None if the folder contains no such file."""
        if "\0" in name or {"", ".", ".."}.intersection(name.split("/")):
            return None
        try:
            info = self._files.get_file_info(f"{self._path}/{name}")
        except OSError as error:
            if error.errno != errno.ENAMETOOLONG:
                raise
            return None
        return info.size if info.is_file else None

    def read(self, name: str, start: int, end: int | None) -> bytes | None:
        """Return the complete lines that start in a byte range, or None if the file is missing."""
        if (size := self.size_of(name)) is None:
            return None
        with io.BufferedReader(
            self._files.open_input_file(f"{self._path}/{name}")
        ) as file:
            if start:
                file.seek(min(start - 1, size))
                file.readline()
            if end is None:
                return file.read()
            remaining_bytes = end - file.tell()
            return (
                file.read(remaining_bytes - 1) + file.readline()
                if remaining_bytes > 0
                else b""
            )


def _split_lines(chunks: list[bytes | None]) -> pa.ListArray:
    """Split each chunk into lines. A missing file yields an empty header followed by a null."""
    lines = pc.split_pattern(pa.array(chunks, pa.binary()), "\n")
    return lines.fill_null(pa.scalar([b"", None], lines.type))
