"""Select rows of Parquet files by position, so that only their keys need a shuffle.

A row's position is a 64-bit hash of its file path plus its row index in that file. A bitmap of
positions takes one bit per row, so a broadcast can cover 100 times as many rows as one of keys.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    collect_list,
    expr,
    get,
    lit,
    map_from_entries,
    sequence,
    struct,
    transform,
    try_element_at,
    xxhash64,
    zeroifnull,
)

from quayside.storage.checkpoints import materialize_with_stats

# These are not plain identifiers, so they cannot collide with a declared column.
FILE, ROW = PLACE = ("in-file", "in-row")
WORD_BITS = 64
BLOCK_WORDS = 64
# Caps the broadcast bitmap at 32 MB. Larger bitmaps use a shuffle join.
MAX_BROADCAST_BLOCKS = 2**16


def with_row_positions(df: DataFrame) -> DataFrame:
    """Add the position columns (``PLACE``). ``df`` must come directly from a Parquet scan."""
    metadata = df.metadataColumn("_metadata")
    return df.withColumns(
        {FILE: xxhash64(metadata["file_path"]), ROW: metadata["row_index"]}
    )


def nowhere(df: DataFrame) -> DataFrame:
    """Return an empty DataFrame with the columns that ``with_row_positions`` would produce."""
    return df.filter("false").withColumns(dict.fromkeys(PLACE, lit(0).cast("bigint")))


class RowPositionSet:
    """A materialized bitmap of row positions, built from two columns in ``PLACE`` order."""

    def __init__(self, positions: DataFrame):
        word_map = map_from_entries(collect_list(struct("word", "bits")))
        word_indices = sequence(lit(0), lit(BLOCK_WORDS - 1))
        words = transform(
            word_indices, lambda index: zeroifnull(try_element_at("_words", index))
        )
        self._blocks = materialize_with_stats(
            positions.toDF(*PLACE)
            .groupBy(FILE, _block().alias("_block"), _word_index().alias("word"))
            .agg(bit_or(_bit_mask()).alias("bits"))
            .groupBy(FILE, "_block")
            .agg(word_map.alias("_words"))
            .withColumn("_words", words)
        )

    def is_empty(self) -> bool:
        """Return whether the set contains no positions."""
        return not self._blocks.count

    def is_broadcast(self) -> bool:
        """Return whether the bitmap is broadcast, so that ``split`` needs no shuffle."""
        return self._blocks.count <= MAX_BROADCAST_BLOCKS

    def mark(self, df: DataFrame, name: str) -> DataFrame:
        """Add a boolean column ``name`` that flags the rows whose position is in the set."""
        blocks = (
            broadcast(self._blocks.rows) if self.is_broadcast() else self._blocks.rows
        )
        joined = df.withColumn("_block", _block()).join(
            blocks, [FILE, "_block"], "left"
        )
        is_member = (
            zeroifnull(get("_words", _word_index())).bitwiseAND(_bit_mask()) != 0
        )
        return joined.select(*df.columns, is_member.alias(name))

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into the rows whose position is in the set and the remaining rows."""
        flagged = self.mark(df, "_inside")
        is_member = col("_inside")
        return flagged.filter(is_member).select(df.columns), flagged.filter(
            ~is_member
        ).select(df.columns)


def _block() -> Column:
    return expr(f"`{ROW}` div {WORD_BITS * BLOCK_WORDS}")


def _word_index() -> Column:
    return expr(f"int((`{ROW}` div {WORD_BITS}) % {BLOCK_WORDS})")


def _bit_mask() -> Column:
    return expr(f"shiftleft(1L, int(`{ROW}` % {WORD_BITS}))")
