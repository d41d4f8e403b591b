"""Content-based partitioning that co-locates identical text windows from across the corpus.

A window's anchor is the minimum hash of its fixed-length substrings, i.e. its minimizer (Roberts
et al., "Reducing storage requirements for biological sequence comparison", 2004). Identical windows
share an anchor, and adjacent windows usually do. Each repeated anchor is assigned a bucket
(``home``) identifying one of the text segments that contain it. The anchors of a duplicated passage
map to the same bucket, so the passage is shuffled in one piece. A window whose anchor occurs only
once cannot be a duplicate and is skipped.

Hashes only determine partitioning. A collision shuffles extra text but does not affect the result.
"""

from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    floor,
    inline,
    octet_length,
    sort_array,
    struct,
    substring,
    xxhash64,
)

from quayside.llm.frames import SLICE_ROWS, iter_rows
from quayside.operators.joins import join_lookup
from quayside.storage.checkpoints import materialize_with_stats
from quayside.workers import distribute_package

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def find_anchor_runs(
    text: bytes, window_bytes: int, anchor_bytes: int
) -> tuple[np.ndarray, ...]:
    """Find the maximal runs of consecutive windows that share an anchor.

    Returns each run's anchor, first window offset, window count and anchor occurrence count. The
    last is 1, or 2 if the anchor may occur more than once in the run, as in periodic text.
    """
    hashes = _substring_hashes(text, anchor_bytes)
    hashes_per_window = window_bytes - anchor_bytes + 1
    minima = hashes
    span = 1
    while span < hashes_per_window:
        step = min(span, hashes_per_window - span)
        minima = np.minimum(minima[:-step], minima[step:])
        span = span + step
    is_run_start = np.ones(len(minima), bool)
    np.not_equal(minima[1:], minima[:-1], out=is_run_start[1:])
    run_starts = np.flatnonzero(is_run_start)
    # A run can only contain duplicate windows if its anchor recurs after the run starts.
    repeat_positions = np.flatnonzero(
        (hashes[hashes_per_window - 1 :] == minima) & ~is_run_start
    )
    occurrences = np.ones(len(run_starts), np.int32)
    occurrences[run_starts.searchsorted(repeat_positions) - 1] = 2
    return (
        minima.take(run_starts).view(np.int64),
        run_starts,
        np.diff(run_starts, append=len(minima)),
        occurrences,
    )


def find_candidate_passages(
    texts_df: DataFrame, window_bytes: int, anchor_bytes: int, segment_bytes: int
) -> DataFrame:
    """Return the passages that may contain duplicate windows, each with its ``home`` bucket.

    Input and output both have ``key``, ``start`` (the offset in the document) and ``text``, in
    bytes. All occurrences of a duplicate window end up in passages with the same ``home``.
    """
    distribute_package(texts_df.sparkSession)
    eligible_df = texts_df.filter(octet_length("text") >= window_bytes)
    sources_df = eligible_df.withColumn("source", xxhash64("key", "start"))

    def find_runs(batches):
        rows = iter_rows(batches)
        while chunk := list(islice(rows, SLICE_ROWS)):
            runs_per_text = [
                find_anchor_runs(text, window_bytes, anchor_bytes) for _, text in chunk
            ]
            source_ids = np.repeat(
                [source for source, _ in chunk],
                [len(runs[0]) for runs in runs_per_text],
            )
            anchors, run_starts, counts, occurrences = map(
                np.concatenate, zip(*runs_per_text)
            )
            columns = [
                source_ids,
                anchors,
                run_starts.astype(np.int32),
                counts.astype(np.int32),
                occurrences,
            ]
            yield pa.record_batch(
                columns, names=["source", "anchor", "first", "count", "times"]
            )

    runs_df = sources_df.select("source", "text").mapInArrow(
        find_runs, "source long, anchor long, first int, count int, times int"
    )
    # Segments of a text get consecutive ids, so the minimum consistently selects the same text.
    segment_id = F.hash("source") + floor(col("first") / segment_bytes)
    buckets_df = runs_df.groupBy("anchor").agg(
        F.min(segment_id).alias("home"), F.sum("times").alias("times")
    )
    routed_df = join_lookup(
        runs_df.drop("times"), buckets_df.filter("times > 1").drop("times"), ["anchor"]
    )
    sorted_runs = sort_array(collect_list(struct("home", "first", "count")))
    grouped_df = routed_df.groupBy("source").agg(sorted_runs.alias("routes"))
    routes = materialize_with_stats(
        grouped_df.mapInArrow(
            lambda batches: (_merge_adjacent_runs(b, window_bytes) for b in batches),
            grouped_df.schema,
        )
    )
    exploded_df = sources_df.join(routes.for_join(), "source").select(
        "*", inline("routes")
    )
    return exploded_df.select(
        "home",
        "key",
        (col("start") + col("first")).alias("start"),
        substring("text", col("first") + 1, col("count") + window_bytes - 1).alias(
            "text"
        ),
    )


def _merge_adjacent_runs(batch: pa.RecordBatch, window_bytes: int) -> pa.RecordBatch:
    """In each sorted ``routes`` list, merge same-bucket runs whose byte ranges overlap or touch."""
    route_lists = batch["routes"]
    runs = batch["routes"].flatten()
    row_indices = np.repeat(
        np.arange(len(route_lists)), route_lists.value_lengths().to_numpy()
    )
    buckets, run_starts, counts = (column.to_numpy() for column in runs.flatten())
    is_group_start = np.append(
        True, (np.diff(row_indices) != 0) | (np.diff(buckets) != 0)
    )
    # Shift each (text, bucket) group into a disjoint range so one running maximum covers all groups.
    shifted_starts = (np.cumsum(is_group_start) << 32) + run_starts
    max_ends = np.maximum.accumulate(shifted_starts + counts)
    boundaries = np.flatnonzero(
        np.append(True, shifted_starts[1:] >= max_ends[:-1] + window_bytes)
    )
    lengths = np.maximum.reduceat(max_ends, boundaries) - shifted_starts[boundaries]
    columns = [buckets[boundaries], run_starts[boundaries], lengths.astype(np.int32)]
    offsets = (
        row_indices[boundaries]
        .searchsorted(np.arange(len(route_lists) + 1))
        .astype(np.int32)
    )
    merged_runs = pa.StructArray.from_arrays(columns, fields=list(runs.type))
    routes = pa.ListArray.from_arrays(offsets, merged_runs, route_lists.type)
    return pa.record_batch([batch["source"], routes], schema=batch.schema)


def _substring_hashes(text: bytes, length: int) -> np.ndarray:
    """Hash every substring of ``length`` bytes by repeatedly combining hashes of shorter ones."""
    hashed_bytes = 8 if length >= 8 else 1
    words = np.ndarray(
        len(text) - hashed_bytes + 1, f"<u{hashed_bytes}", text, strides=(1,)
    )
    hashes = words * _HASH_MULTIPLIER
    while hashed_bytes < length:
        step = min(hashed_bytes, length - hashed_bytes)
        left = hashes[:-step]
        hashes = (left ^ (left >> np.uint64(31))) * _HASH_MULTIPLIER + hashes[step:]
        hashed_bytes = hashed_bytes + step
    return hashes
