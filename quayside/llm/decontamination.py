"""Benchmark contamination detection using size-partitioned MinHash containment search.

MinHash collision probability equals Jaccard similarity, which is tiny for a short item in a long
document even when the item is fully contained. Both sides are therefore partitioned by size, and
each partition uses enough hash functions for its worst case (Zhu, Nargesian, Pu and Miller, "LSH
Ensemble", 2016). Documents that exceed the largest partition are sketched in segments. A single
matching MinHash value produces a candidate, so recall does not drop when an item spans several
segments. Candidates are verified by exact shingle comparison.

The benchmark is indexed in blocks of bounded size. With a single block, documents are checked in
one pass with no shuffle or join. With multiple blocks, the corpus is scanned once per block and
the matches are joined back to it.
"""

import math
from dataclasses import dataclass
from functools import cache, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_min,
    coalesce,
    col,
    collect_set,
    explode,
    floor,
    octet_length,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)

from quayside.llm.characters import SPACE, normalize_code_points
from quayside.llm.frames import (
    join_annotations,
    document_key,
    make_arrow_udf,
    unique_column_name,
    utf8,
)
from quayside.operators.running import with_running_aggregates, total
from quayside.storage.checkpoints import checkpoint, materialize_with_stats

SEGMENT_BATCH_SIZE = 16
_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 1 << 64)
_FILTER_BITS = 22
_LEAKS_TYPE = "array<struct<item_id: long, containment: double>>"


@dataclass(frozen=True)
class ContainmentSettings:
    """Match criteria, accuracy and index size for the containment search.

    An item has leaked if a document contains at least ``threshold`` of its distinct shingles.
    ``miss_rate`` bounds the false negative probability for a leak exactly at the threshold. Each
    index block holds ``block_bytes`` of items and sketches, plus at most one item.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_rate: float = 1e-4
    segment_shingles: int = 128
    block_bytes: int = 32 * 1024 * 1024

    def hashes_needed(self, item_size: int, segment_size: int) -> int:
        """Return the sketch length for a minimum item and maximum segment size, in shingles."""
        collision_prob = self.threshold * item_size / (item_size + segment_size)
        return math.ceil(math.log(self.miss_rate) / math.log1p(-collision_prob))


class ShingledText:
    """Word shingles of a text. Text shorter than a shingle yields one, or none without words."""

    def __init__(self, text: bytes, shingle_words: int):
        self._points = normalize_code_points(text.decode(errors="replace"), "LMN")
        self._gaps = np.flatnonzero(self._points == SPACE)
        self._width = max(1, min(shingle_words, len(self._gaps) - 1))

    def exact(self) -> set[tuple[str, ...]]:
        """Return the distinct shingles as tuples of words."""
        words = self._points.tobytes().decode("utf-32-le").split(" ")[1:-1]
        return set(zip(*(words[offset:] for offset in range(self._width))))

    def hashes(self) -> np.ndarray:
        """Compute a 32-bit polynomial hash of each shingle using one prefix sum over the text."""
        length = len(self._points)
        powers, inverse_powers = _powers(length.bit_length())
        prefix_sums = np.cumsum(self._points * powers[:length]).take(self._gaps)
        starts = self._gaps[: -self._width]
        hashes = (
            prefix_sums[self._width :] - prefix_sums[: -self._width]
        ) * inverse_powers.take(starts)
        hashes ^= hashes >> np.uint64(29)
        return (hashes * np.uint64(_BASE) >> np.uint64(32)).astype(np.uint32)


class ItemIndex:
    """Inverted index from MinHash values to the benchmark items in one block."""

    def __init__(self, items: pa.Table, settings: ContainmentSettings):
        self._settings = settings
        self._ids = items["item_id"].to_pylist()
        self._texts = items["text"].to_pylist()
        self._smallest = _floor_power_of_two(min(items["size"].to_pylist()))
        sketches = items["sketch"].combine_chunks()
        min_hashes = sketches.flatten().to_numpy()
        lengths = sketches.value_lengths().to_numpy()
        item_indices = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
        hash_indices = (
            np.arange(len(min_hashes)) - (np.cumsum(lengths) - lengths)[item_indices]
        )
        keys = hash_indices << 32 | min_hashes
        order = np.argsort(keys)
        self._keys = keys[order]
        self._owners = item_indices[order]
        self._filter = np.zeros(1 << _FILTER_BITS, bool)
        self._filter[min_hashes % len(self._filter)] = True

    def candidates(self, hashes: np.ndarray) -> set[int]:
        """Return the indices of items that share a MinHash value with any document segment."""
        if not len(hashes):
            return set()
        segment_size = min(
            self._settings.segment_shingles, 1 << (len(hashes) - 1).bit_length()
        )
        num_hashes = self._settings.hashes_needed(self._smallest, segment_size)
        segments = np.resize(
            hashes, (math.ceil(len(hashes) / segment_size), segment_size)
        )
        item_indices = set()
        for start in range(0, len(segments), SEGMENT_BATCH_SIZE):
            min_hashes = minhash(
                segments[start : start + SEGMENT_BATCH_SIZE], num_hashes
            ).ravel()
            hit_indices = np.flatnonzero(
                self._filter.take(min_hashes % np.uint32(len(self._filter)))
            )
            keys = hit_indices % num_hashes << 32 | min_hashes[hit_indices]
            lows, highs = (
                np.searchsorted(self._keys, keys, side) for side in ("left", "right")
            )
            for low, high in zip(lows[lows < highs], highs[lows < highs]):
                item_indices.update(self._owners[low:high].tolist())
        return item_indices

    def leaks(self, text: bytes) -> list[tuple[int | None, float]]:
        """Return the id and exact containment of each item leaked in the text."""
        document = ShingledText(text, self._settings.shingle_words)
        candidates = self.candidates(document.hashes())
        doc_shingles = document.exact() if candidates else set()
        matches = []
        for item_idx in candidates:
            item_shingles = ShingledText(
                self._texts[item_idx], self._settings.shingle_words
            ).exact()
            containment = len(item_shingles & doc_shingles) / len(item_shingles)
            if containment >= self._settings.threshold:
                matches.append((self._ids[item_idx], containment))
        return matches


def minhash(hash_sets: np.ndarray, count: int) -> np.ndarray:
    """Compute the MinHash sketch of each row of 32-bit hashes using ``count`` permutations."""
    return (hash_sets[:, :, None] * _multipliers(count)).min(axis=1)


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: ContainmentSettings = ContainmentSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
    leaks_column: str = "leaks",
) -> DataFrame:
    """Add an unordered array of each document's leaks as (``item_id``, ``containment``) structs.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Words are runs of letters and digits,
    compared case-insensitively. Text that is null or has no words never matches, on either side.
    An item shorter than a shingle only matches a document consisting of the same words. Duplicate
    documents are preserved and duplicate items count once. Long texts are never truncated. Empty
    input returns no rows, and an empty benchmark yields empty arrays. An existing ``leaks_column``
    is overwritten.
    """
    spark = documents.sparkSession
    key = document_key(id_column, text_column)
    items = materialize_with_stats(
        _sketch_items(benchmark, settings), blocks=collect_set("block")
    )
    blocks = sorted(items.figures["blocks"])
    empty_leaks = array().cast(_LEAKS_TYPE)

    def broadcast_index(block: int) -> Broadcast:
        block_items = items.rows.filter(col("block") == block).toArrow()
        return spark.sparkContext.broadcast(ItemIndex(block_items, settings))

    def search_index(index: Broadcast) -> Column:
        search_udf = make_arrow_udf(
            spark, lambda text: index.value.leaks(text), _LEAKS_TYPE
        )
        return array_distinct(search_udf(utf8(text_column)))

    def scan_corpus(index: Broadcast) -> DataFrame:
        matches_df = checkpoint(
            documents.select(key, explode(search_index(index))).toDF("key", "leak")
        )
        index.unpersist()
        return matches_df

    if len(blocks) <= 1:
        return documents.withColumn(
            leaks_column,
            search_index(broadcast_index(*blocks)) if blocks else empty_leaks,
        )
    matches_df = reduce(
        DataFrame.union, (scan_corpus(broadcast_index(block)) for block in blocks)
    )
    leaks_by_key = materialize_with_stats(
        matches_df.groupBy("key").agg(collect_set("leak").alias(leaks_column))
    )
    joined_df = join_annotations(documents, key, leaks_by_key.for_join())
    return joined_df.withColumn(leaks_column, coalesce(leaks_column, empty_leaks))


def flag_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: ContainmentSettings = ContainmentSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add ``contaminated``, ``n_items``, and the top match's ``item_id`` and ``containment``.

    ``n_items`` counts the leaked items. The top match has the highest containment, with ties
    broken by lowest id. Clean documents get a null ``item_id`` and containment 0. All rows are
    preserved, including nulls and duplicates, and existing columns are only overwritten if they
    share an output name. See ``find_leaks`` for the matching rules.
    """
    leaks_column = unique_column_name(documents, "_leaks")
    leaks = col(leaks_column)
    ranked = transform(
        leaks, lambda leak: struct(-leak["containment"], leak.alias("leak"))
    )
    summary = {
        "n_items": F.size(array_distinct(leaks["item_id"])).cast("long"),
        "item_id": array_min(ranked)["leak"]["item_id"],
        "containment": zeroifnull(array_max(leaks["containment"])),
        "contaminated": F.size(leaks) > 0,
    }
    annotated_df = find_leaks(
        documents, benchmark, settings, id_column, text_column, leaks_column
    )
    return annotated_df.withColumns(summary).drop(leaks_column)


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: ContainmentSettings = ContainmentSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop documents in which ``find_leaks`` detects a leak, leaving other rows unchanged."""
    leaks_column = unique_column_name(documents, "_leaks")
    annotated_df = find_leaks(
        documents, benchmark, settings, id_column, text_column, leaks_column
    )
    return annotated_df.filter(F.size(leaks_column) == 0).drop(leaks_column)


def _sketch_items(benchmark: DataFrame, settings: ContainmentSettings) -> DataFrame:
    """Deduplicate items, drop those without words, and add ``size``, ``sketch`` and ``block``."""

    def compute_sketch(text: bytes) -> tuple[int, list[int]]:
        hashes = np.unique(ShingledText(text, settings.shingle_words).hashes())
        if not len(hashes):
            return 0, []
        num_hashes = settings.hashes_needed(
            _floor_power_of_two(len(hashes)), settings.segment_shingles
        )
        return len(hashes), minhash(hashes[None, :], num_hashes)[0].tolist()

    sketch_udf = make_arrow_udf(
        benchmark.sparkSession, compute_sketch, "struct<size: int, sketch: array<long>>"
    )
    items_df = (
        benchmark.select(col("item_id").cast("long"), utf8("text").alias("text"))
        .distinct()
        .withColumn("sketched", sketch_udf("text"))
        .select(
            "item_id", "text", xxhash64("item_id", "text").alias("draw"), "sketched.*"
        )
    )
    item_bytes = octet_length("text") + 12 * F.size("sketch").cast("long")
    offsets_df = with_running_aggregates(
        items_df, [], ["draw"], before={"bytes_before": total(item_bytes)}
    )
    block = floor(col("bytes_before") / settings.block_bytes)
    return offsets_df.filter("size > 0").withColumn("block", block)


def _floor_power_of_two(size: int) -> int:
    return 1 << (size.bit_length() - 1)


@cache
def _powers(bits: int) -> tuple[np.ndarray, ...]:
    return tuple(
        np.cumprod(np.full(1 << bits, base, np.uint64))
        for base in (_BASE, _INVERSE_BASE)
    )


@cache
def _multipliers(count: int) -> np.ndarray:
    """Return the first ``count`` values of a fixed pseudorandom sequence of odd multipliers."""
    return np.random.PCG64(0).random_raw(count).astype(np.uint32) | np.uint32(1)
