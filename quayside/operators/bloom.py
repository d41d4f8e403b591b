"""A distributed Bloom filter over a table's keys, stored as a DataFrame at two bytes per key.

It is a split-block filter, as in the Parquet format: a key hashes to one block and sets one bit in
each of its eight words. Each block is a row, so the filter is built by an aggregation and probed by
a join, and never has to fit in one machine's memory. The false positive rate is about 0.1%.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    call_function,
    col,
    lit,
    pmod,
    xxhash64,
    zeroifnull,
)

WORD_COLUMNS = [f"word_{n}" for n in range(8)]
KEYS_PER_BLOCK = 32


def build_bloom_filter(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Build a filter with one row per non-empty block and the total block count in ``blocks``."""
    num_keys = df.agg(approx_count_distinct(xxhash64(*key))).first()[0]
    return build_sized_bloom_filter(df, key, num_keys // KEYS_PER_BLOCK + 1)


def build_sized_bloom_filter(
    df: DataFrame, key: Sequence[str], num_blocks: int
) -> DataFrame:
    """Build a filter with ``num_blocks`` blocks. Too few blocks raise the false positive rate."""
    return (
        df.groupBy(_block_index(key, lit(num_blocks)).alias("block"))
        .agg(*(bit_or(_bit_mask(key, word)).alias(word) for word in WORD_COLUMNS))
        .withColumn("blocks", lit(num_blocks).cast("bigint"))
    )


def probe_keys(df: DataFrame, bloom_filter: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the distinct keys of ``df`` with ``maybe_known``. False means definitely absent."""
    num_blocks = bloom_filter.agg(F.max("blocks")).scalar()
    return probe_rows(
        df.select(*key).distinct(), bloom_filter, key, num_blocks, "maybe_known"
    )


def probe_rows(
    df: DataFrame,
    bloom_filter: DataFrame,
    key: Sequence[str],
    num_blocks: Column,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, true if the row's key may be in a filter of ``num_blocks`` blocks."""
    words = bloom_filter.select(
        *(col(column).alias(f"_{column}") for column in ["block", *WORD_COLUMNS])
    )
    all_bits_set = lit(True)
    for word in WORD_COLUMNS:
        all_bits_set &= zeroifnull(f"_{word}").bitwiseAND(_bit_mask(key, word)) != 0
    probed = df.withColumn("_block", _block_index(key, num_blocks)).join(
        words, "_block", "left"
    )
    return probed.withColumn(output_col, all_bits_set).drop(*words.columns)


def _block_index(key: Sequence[str], num_blocks: Column) -> Column:
    return pmod(xxhash64(*key), num_blocks)


def _bit_mask(key: Sequence[str], word: str) -> Column:
    position = xxhash64(xxhash64(*key), lit(word)).bitwiseAND(63).cast("int")
    return call_function("shiftleft", lit(1).cast("bigint"), position)
