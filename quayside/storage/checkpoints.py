"""Checkpointing of intermediate results to the shared folder, so they survive executor loss."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from quayside.storage.folders import OwnedFolder, get_shared_folder, unique_name

BROADCAST_LIMIT_BYTES = 32 * 1024 * 1024
BYTES_PER_FIELD = 16

# Materializes a DataFrame once and returns a DataFrame that reads the stored result.
CheckpointFn = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class MaterializedFrame:
    """A materialized DataFrame and the statistics collected while writing it."""

    rows: DataFrame
    count: int
    column_bytes: dict[str, int]
    figures: dict[str, Any]

    def fits(self, *columns: str) -> bool:
        """Return whether the given columns (default: all) are small enough to broadcast."""
        total_bytes = sum(
            self.column_bytes[name] for name in columns or self.column_bytes
        )
        return total_bytes <= BROADCAST_LIMIT_BYTES

    def for_join(self, *columns: str) -> DataFrame:
        """Select columns (default: all), with a broadcast hint if their measured size allows it.

        Spark greatly overestimates sizes after a join or an aggregation, so without the hint it
        would start shuffling a huge table before it finds that the other side is small.
        """
        df = self.rows.select(*columns) if columns else self.rows
        return broadcast(df) if self.fits(*columns) else df

    def part_for_join(self, condition: Column, *columns: str) -> DataFrame:
        """Like ``for_join`` for a filtered subset, which may fit even if the full data does not."""
        filtered_df = self.rows.filter(condition).select(*columns)
        return (
            broadcast(filtered_df)
            if self.fits(*columns)
            else materialize_with_stats(filtered_df).for_join()
        )


# A DataFrame of unknown size, or one with size statistics that allow better join planning.
FrameLike = DataFrame | MaterializedFrame


def plain(rows: FrameLike) -> DataFrame:
    """Return the underlying DataFrame."""
    return rows.rows if isinstance(rows, MaterializedFrame) else rows


def is_broadcastable(rows: FrameLike, *columns: str) -> bool:
    """Return whether the columns (default: all) are known to be small enough to broadcast."""
    return isinstance(rows, MaterializedFrame) and rows.fits(*columns)


def broadcast_if_small(rows: FrameLike, *columns: str) -> DataFrame:
    """Select the columns, with a broadcast hint if they are known to be small."""
    return (
        rows.for_join(*columns)
        if isinstance(rows, MaterializedFrame)
        else rows.select(*columns)
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize the DataFrame and truncate its lineage."""
    sc = rows.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(get_shared_folder(rows.sparkSession).path)
    return rows.checkpoint()


def write_inside(folder: OwnedFolder, rows: DataFrame) -> DataFrame:
    """Like ``checkpoint``, but via Parquet, which also resets Spark's size estimate.

    A regular checkpoint inherits the estimate. In iterative joins the estimate is then squared on
    every iteration, until query planning stalls on numbers with millions of digits.
    """
    path = f"{folder.path}/{unique_name('rows')}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_with_stats(
    rows: DataFrame, checkpoint_fn: CheckpointFn = checkpoint, **metrics: Column
) -> MaterializedFrame:
    """Materialize the DataFrame, collecting row count, size and extra metrics in the same pass."""
    observation = Observation()
    materialized_df = checkpoint_fn(
        rows.observe(observation, *_build_stats_aggregates(rows, metrics))
    )
    return _build_materialized_frame(materialized_df, observation.get)


def sized(rows: DataFrame) -> MaterializedFrame:
    """Like ``materialize_with_stats`` without the checkpoint, for data that is cheap to reread."""
    return _build_materialized_frame(
        rows, rows.agg(*_build_stats_aggregates(rows, {})).first().asDict()
    )


def _build_stats_aggregates(
    rows: DataFrame, metrics: dict[str, Column]
) -> list[Column]:
    size_exprs = (
        f"sum({_bytes_sql(f'`{field.name}`', field.dataType)})" for field in rows.schema
    )
    aggs = {
        "_count": F.count("*"),
        "_sizes": expr(f"array({', '.join(size_exprs)})"),
        **metrics,
    }
    return [column.alias(name) for name, column in aggs.items()]


def _build_materialized_frame(
    rows: DataFrame, stats: dict[str, Any]
) -> MaterializedFrame:
    column_bytes = {
        name: size or 0 for name, size in zip(rows.columns, stats.pop("_sizes"))
    }
    return MaterializedFrame(rows, stats.pop("_count"), column_bytes, stats)


def _bytes_sql(column: str, data_type: DataType) -> str:
    match data_type:
        case StructType():
            return " + ".join(
                _bytes_sql(f"{column}.`{f.name}`", f.dataType) for f in data_type
            )
        case StringType() | BinaryType() | ArrayType() | MapType():
            return f"{BYTES_PER_FIELD}L + coalesce(octet_length(CAST({column} AS string)), 0)"
    return f"{BYTES_PER_FIELD}L"
