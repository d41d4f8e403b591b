"""Reshard a stored corpus with minimal data movement.

A shard is a list of Parquet files. A minimum-cost flow from the source shard sizes to the target
capacities determines how many bytes move between each pair. Each source shard's files are then
treated as one contiguous byte range and split into blocks of those sizes, starting with the block
that stays in place. Only files with an outgoing block are rewritten, without a shuffle; the new
layout references the others at their existing paths. Existing files are never modified or deleted.

A layout has one entry per file, like Spark's own file index. Row data stays on the executors.
"""

import json
import re
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    element_at,
    octet_length,
    struct,
)
from pyspark.sql.types import StructType

from quayside.llm.flow import solve_min_cost_flow
from quayside.llm.frames import join_annotations, unique_column_name, utf8
from quayside.operators.running import with_running_aggregates, total
from quayside.storage.checkpoints import materialize_with_stats
from quayside.storage.folders import Folder, OwnedFolder


class ShardFile(NamedTuple):
    """One file of a shard. Its ``size`` is the sum of ``row_size`` over its rows."""

    shard: int
    uri: str
    rows: int
    size: int


class Block(NamedTuple):
    """A contiguous row range of a file, with its source and target shards (possibly the same)."""

    uri: str
    first_row: int
    size: int
    source: int
    target: int


def row_size(text_column: str) -> Column:
    """Return a row's size: the UTF-8 byte length of its text (zero if null) plus one."""
    return octet_length(utf8(text_column)).cast("long") + 1


@dataclass(frozen=True)
class Layout:
    """An ordered manifest of the files in each shard. Empty files are omitted."""

    spark: SparkSession
    schema: StructType
    text_column: str
    files: tuple[ShardFile, ...]

    @classmethod
    def of_table(
        cls,
        spark: SparkSession,
        path: str,
        text_column: str = "text",
        max_shards: int = 1024,
    ) -> "Layout":
        """Build the layout of an unpartitioned Parquet table: one shard per file, in name order.

        Beyond ``max_shards`` files, adjacent files share a shard to bound the flow problem's size.
        """
        df = spark.read.option("recursiveFileLookup", True).parquet(path)
        file_stats = _measure_files(df, text_column)
        num_shards = min(len(file_stats), max_shards)
        files = (
            ShardFile(i * num_shards // len(file_stats), *stats)
            for i, stats in enumerate(file_stats)
        )
        return cls(spark, df.schema, text_column, tuple(files))

    @classmethod
    def load(cls, spark: SparkSession, folder: Folder, name: str) -> "Layout":
        """Load a layout saved by this or any other session."""
        manifest = json.loads(folder.read_text(name))
        files = tuple(ShardFile(*file) for file in manifest["files"])
        return cls(
            spark,
            StructType.fromJson(manifest["schema"]),
            manifest["text_column"],
            files,
        )

    def save(self, folder: Folder, name: str) -> None:
        """Atomically write the layout as a small JSON file, failing if it already exists."""
        metadata = {"schema": self.schema.jsonValue(), "text_column": self.text_column}
        if not folder.make().publish_text(
            name, json.dumps(metadata | {"files": self.files})
        ):
            raise FileExistsError(f"{folder.path}/{name}")

    def sizes(self) -> Counter:
        """Return the total size of each shard."""
        sizes = Counter()
        for file in self.files:
            sizes[file.shard] += file.size
        return sizes

    def even_capacities(self, num_shards: int) -> list[int]:
        """Split the total size into ``num_shards`` capacities that differ by at most one."""
        total_size = self.sizes().total()
        return [(total_size + shard) // num_shards for shard in range(num_shards)]

    def read(self) -> DataFrame:
        """Read all rows, adding ``shard`` and ``slot``, a gapless 0-based index within the shard.

        Stored columns with those names are overwritten. A layout without files returns no rows.
        """
        slot_offsets, row_counts = [], Counter()
        for file in self.files:
            slot_offsets.append(row_counts[file.shard])
            row_counts[file.shard] += file.rows
        file_offsets = self._per_file(
            self.files,
            shard=pa.array([file.shard for file in self.files], pa.int32()),
            slot=pa.array(slot_offsets, pa.int64()),
        )
        df, origin_column = self._scan([file.uri for file in self.files])
        joined = join_annotations(df, col(origin_column)["uri"], file_offsets)
        return joined.withColumn("slot", col("slot") + col(origin_column)["row"]).drop(
            origin_column
        )

    def plan(
        self,
        capacities: Sequence[int],
        cost: Callable[[int, int], int] = lambda source, target: 1,
    ) -> list[Block]:
        """Return the blocks of every file that must be rewritten to meet ``capacities``.

        ``cost`` gives the positive per-byte cost of moving from a source shard to a target shard;
        staying in place is free. Rows are never split: a row that spans a boundary is assigned by
        its midpoint, so a shard can deviate from its capacity by half a row per boundary.
        Insufficient total capacity raises an error.
        """
        sizes = self.sizes()
        sources = sorted(sizes)
        targets = range(len(capacities))
        costs = [
            [0 if source == target else cost(source, target) for target in targets]
            for source in sources
        ]
        flow = solve_min_cost_flow(
            np.array([sizes[source] for source in sources], np.int64),
            np.array(capacities, np.int64),
            np.array(costs).reshape(len(sources), len(targets)),
        )
        boundaries = {
            source: _target_boundaries(source, outflow)
            for source, outflow in zip(sources, flow)
        }
        blocks, files_to_split, shard_offsets = [], {}, Counter()
        for file in self.files:
            start = shard_offsets[file.shard]
            file_boundaries = [
                (end - start, target)
                for end, target in boundaries[file.shard]
                if end > start
            ]
            if file_boundaries[0][0] >= file.size:
                blocks.append(
                    Block(file.uri, 0, file.size, file.shard, file_boundaries[0][1])
                )
            else:
                files_to_split[file] = file_boundaries
            shard_offsets[file.shard] += file.size
        blocks += self._cut_files(files_to_split) if files_to_split else []
        affected_uris = {block.uri for block in blocks if block.source != block.target}
        return sorted(block for block in blocks if block.uri in affected_uris)

    def rewrite(self, blocks: Sequence[Block], folder: Folder) -> "Layout":
        """Execute a plan, writing to a new subfolder of ``folder``, and return the new layout.

        Rows are copied unchanged, including nulls, duplicates and very long values.
        """
        if not blocks:
            return self
        routes_by_uri = {}
        for block in sorted(blocks):
            routes_by_uri.setdefault(block.uri, []).append(
                (block.first_row, block.target)
            )
        affected = [file for file in self.files if file.uri in routes_by_uri]
        df, origin_column = self._scan([file.uri for file in affected])
        shard_column = unique_column_name(df, "shard")
        routes = pa.array(
            [routes_by_uri[file.uri] for file in affected],
            _pair_list_type("first_row", "target"),
        )
        routed = join_annotations(
            df,
            col(origin_column)["uri"],
            self._per_file(affected, **{shard_column: routes}),
        )
        candidate_routes = F.filter(
            shard_column, lambda route: route["first_row"] <= col(origin_column)["row"]
        )
        output = OwnedFolder(folder, "shards")
        resharded = routed.withColumn(
            shard_column, element_at(candidate_routes, -1)["target"]
        ).drop(origin_column)
        resharded.write.partitionBy(shard_column).parquet(output.path)

        reader = self.spark.read.schema(self.schema).option("recursiveFileLookup", True)
        new_files = [
            ShardFile(int(uri.split("/")[-2].rpartition("=")[2]), uri, num_rows, size)
            for uri, num_rows, size in _measure_files(
                reader.parquet(output.path), self.text_column
            )
        ]
        unchanged_files = [file for file in self.files if file.uri not in routes_by_uri]
        return Layout(
            self.spark, self.schema, self.text_column, (*unchanged_files, *new_files)
        )

    def _cut_files(
        self, boundaries: dict[ShardFile, list[tuple[int, int]]]
    ) -> list[Block]:
        """Convert byte boundaries within files into row-aligned blocks."""
        df, origin_column = self._scan([file.uri for file in boundaries])
        files = list(boundaries)
        file_ids = self._per_file(files, file=pa.array(range(len(files)), pa.int32()))
        row_sizes = df.select(
            f"{origin_column}.*", row_size(self.text_column).alias("size")
        )
        row_sizes = join_annotations(row_sizes, col("uri"), file_ids).drop("uri")
        row_offsets = with_running_aggregates(
            row_sizes, ["file"], ["row"], before={"offset": total(col("size"))}
        )
        ends = pa.array(list(boundaries.values()), _pair_list_type("end", "target"))
        boundaries_df = self.spark.createDataFrame(
            pa.table({"file": range(len(files)), "cuts": ends})
        )
        midpoint = col("offset") + col("size") / 2
        target = F.filter("cuts", lambda boundary: midpoint < boundary["end"])[0][
            "target"
        ].alias("target")
        grouped = row_offsets.join(broadcast(boundaries_df), "file").groupBy(
            "file", target
        )
        block_stats = grouped.agg(F.min("row"), F.sum("size")).collect()
        return [
            Block(files[file_id].uri, first_row, size, files[file_id].shard, target)
            for file_id, target, first_row, size in block_stats
        ]

    def _scan(self, uris: list[str]) -> tuple[DataFrame, str]:
        """Read files and return their rows and the name of an added (``uri``, ``row``) column."""
        paths = [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri)) for uri in uris]
        df = self.spark.read.schema(self.schema).parquet(*paths)
        origin_column = unique_column_name(df, "_origin")
        metadata = df.metadataColumn("_metadata")
        origin = struct(
            metadata["file_path"].alias("uri"), metadata["row_index"].alias("row")
        )
        return df.withColumn(origin_column, origin), origin_column

    def _per_file(self, files: Sequence[ShardFile], **columns: pa.Array) -> DataFrame:
        uris = pa.array([file.uri for file in files], pa.string())
        return materialize_with_stats(
            self.spark.createDataFrame(pa.table({"key": uris, **columns}))
        ).for_join()


def _measure_files(df: DataFrame, text_column: str) -> list[tuple[str, int, int]]:
    uri = df.metadataColumn("_metadata")["file_path"].alias("uri")
    row_sizes = df.select(uri, row_size(text_column).alias("size"))
    return sorted(
        map(tuple, row_sizes.groupBy("uri").agg(count("*"), F.sum("size")).collect())
    )


def _target_boundaries(shard: int, outflow: np.ndarray) -> list[tuple[int, int]]:
    """Return a shard's (end offset, target) pairs, starting with the bytes that stay in place."""
    targets = sorted(
        np.flatnonzero(outflow).tolist(), key=lambda target: target != shard
    )
    return list(zip(np.cumsum(outflow[targets]).tolist(), targets))


def _pair_list_type(first_field: str, second_field: str) -> pa.DataType:
    return pa.list_(pa.struct([(first_field, pa.int64()), (second_field, pa.int32())]))
