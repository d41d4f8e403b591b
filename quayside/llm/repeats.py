"""Exact substring deduplication: remove long byte sequences that occur earlier in the corpus.

A single suffix array of the corpus would need a cluster-wide shuffle for each merge pass. Instead,
candidate passages are bucketed so that all occurrences of a substring share a bucket (the ``home``
column, see ``anchors``). Each task shards the passages of several buckets, computes each shard's
Burrows-Wheeler transform, and merges the transforms by interleave refinement (see ``bwt``).
Adjacent suffixes whose common prefix covers a full window form an interval, in which every suffix
but the earliest is a duplicate.

A bucket that is too large for one merge is salted into sub-buckets, which catch most duplicates.
The remaining windows are bucketed again, this time by their full content, until no bucket is
oversized.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema

from quayside.llm import bwt
from quayside.llm.anchors import find_candidate_passages
from quayside.llm.frames import (
    join_annotations,
    document_key,
    make_arrow_udf,
    iter_rows,
    utf8,
    with_struct_fields,
)
from quayside.operators.joins import join_lookup
from quayside.storage.checkpoints import (
    checkpoint,
    materialize_with_stats,
    write_inside,
)
from quayside.storage.folders import OwnedFolder, get_shared_folder

# Ratio of merge size to bucket size. Each split shrinks an oversized bucket by about this factor.
BUCKETS_PER_MERGE = 32


@dataclass(frozen=True)
class SubstringDedupSettings:
    """The minimum duplicate length to remove, plus sizes that affect only speed and memory.

    A merge batches whole buckets until it has ``shards`` shards of about ``shard_bytes``. An
    oversized bucket is split into sub-buckets of about ``merge_bytes``.
    """

    min_bytes: int = 100
    anchor_bytes: int = 40
    shards: int = 4
    shard_bytes: int = 8 * 1024
    merge_bytes: int = 128 * 1024


def remove_duplicate_substrings(
    documents: DataFrame,
    settings: SubstringDedupSettings = SubstringDedupSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add ``removed`` (the maximal duplicate spans) and ``kept`` (the remaining bytes).

    A byte is removed if it lies in a substring of ``min_bytes`` that also starts earlier: in a
    document with a smaller id, or earlier in the same one, including overlaps. Substrings are
    matched against the original input and never cross documents. Spans are UTF-8 byte offsets with
    an exclusive ``end``. They may split a character, which is why ``kept`` is binary.

    Null text is treated as empty. Null ids sort last, and ties on id are broken by text hash. Rows
    with the same id and text count as one document and get the same result. Texts are never
    truncated, and empty input gives empty output. Other columns pass through unread; existing
    ``removed`` and ``kept`` columns are overwritten.
    """
    key = document_key(id_column, text_column)
    pending = documents.select(
        key.alias("key"),
        lit(0).cast("long").alias("start"),
        utf8(text_column).alias("text"),
    )
    anchor_bytes = min(settings.anchor_bytes, settings.min_bytes)
    span_dfs = []
    was_split = True
    while was_split:
        classified, was_split = _find_duplicate_spans(
            pending, anchor_bytes, settings, len(span_dfs)
        )
        span_dfs.append(classified.where(col("text").isNull()).drop("text"))
        pending = classified.where(col("text").isNotNull()).drop("end")
        anchor_bytes = settings.min_bytes

    spans = sort_array(collect_set(struct("start", "end"))).alias("removed")
    duplicates = materialize_with_stats(
        reduce(DataFrame.union, span_dfs).groupBy("key").agg(spans)
    )
    remove_spans_udf = make_arrow_udf(
        documents.sparkSession,
        _remove_spans,
        "struct<removed: array<struct<start: long, end: long>>, kept: binary>",
    )
    affected_text = when(col("removed").isNotNull(), utf8(text_column))
    result = with_struct_fields(
        join_annotations(documents, key, duplicates.for_join()),
        remove_spans_udf(affected_text, "removed"),
    )
    return result.withColumn("kept", coalesce("kept", utf8(text_column)))


def find_duplicate_windows(
    passages: list[tuple[tuple, int, bytes]], settings: SubstringDedupSettings
) -> list[np.ndarray]:
    """For each (document, start, text) passage, flag windows that occur earlier in any passage."""
    document_ranks = {
        key: rank for rank, key in enumerate(sorted({p[0] for p in passages}))
    }
    global_starts = [
        (document_ranks[document] << 32) + start for document, start, _ in passages
    ]
    min_start_by_text = {}
    for global_start, (_, _, text) in zip(global_starts, passages):
        min_start_by_text[text] = min(
            global_start, min_start_by_text.get(text, global_start)
        )

    # Adjacent passages are similar, so round-robin keeps each shard duplicate-free and fast to sort.
    distinct_texts = list(min_start_by_text)
    num_shards = max(
        settings.shards, sum(map(len, distinct_texts)) // settings.shard_bytes
    )
    shards = [
        distinct_texts[i::num_shards]
        for i in range(min(num_shards, len(distinct_texts)))
    ]
    merged = bwt.merge([bwt.transform(shard) for shard in shards], settings.min_bytes)

    texts = [text for shard in shards for text in shard]
    sizes = np.array([len(text) + 1 for text in texts])
    offsets = np.cumsum(sizes) - sizes
    shifts = np.array([min_start_by_text[text] for text in texts]) - offsets
    positions = np.arange(sizes.sum()) + np.repeat(shifts, sizes)
    is_interval_start = merged.common < settings.min_bytes
    first_in_interval = np.minimum.reduceat(
        positions.take(merged.places), np.flatnonzero(is_interval_start)
    )
    positions[merged.places] = first_in_interval.take(np.cumsum(is_interval_start) - 1)

    offset_by_text = dict(zip(texts, offsets.tolist()))
    duplicate_masks = []
    for global_start, (_, _, text) in zip(global_starts, passages):
        windows = np.arange(len(text) - settings.min_bytes + 1)
        duplicate_masks.append(
            positions.take(offset_by_text[text] + windows) < global_start + windows
        )
    return duplicate_masks


def _find_duplicate_spans(
    texts: DataFrame,
    anchor_bytes: int,
    settings: SubstringDedupSettings,
    iteration: int,
) -> tuple[DataFrame, bool]:
    """Run one deduplication pass and return its spans and whether any bucket was split.

    Duplicate spans have a null ``text``; unresolved spans keep theirs for the next pass.
    """
    bucket_bytes = max(1, settings.merge_bytes // BUCKETS_PER_MERGE)
    # Grow the sub-buckets if repeated splitting has not helped, to guarantee termination.
    sub_bucket_bytes = settings.merge_bytes << max(0, iteration - 4)
    with OwnedFolder(get_shared_folder(texts.sparkSession), "passages") as folder:
        candidates = find_candidate_passages(
            texts, settings.min_bytes, anchor_bytes, bucket_bytes
        )
        passages = write_inside(
            folder, _split_passages(candidates, settings.min_bytes, 2 * bucket_bytes)
        )
        num_salts = ceil(F.sum(octet_length("text")) / sub_bucket_bytes).alias("parts")
        oversized = materialize_with_stats(
            passages.groupBy("home").agg(num_salts).where("parts > 1")
        )
        salt = pmod(xxhash64("key", "start", lit(iteration)), col("parts"))
        salted = join_lookup(passages, oversized.for_join(), ["home"], "left").select(
            "home", salt.alias("part"), "key", "start", "text"
        )
        schema = salted.select("key", "start", col("start").alias("end"), "text").schema
        arrow_schema = to_arrow_schema(schema)

        def classify_partition(batches):
            for rows in _iter_merge_batches(
                iter_rows(batches), settings.shards * settings.shard_bytes
            ):
                yield pa.RecordBatch.from_pylist(
                    list(_classify_spans(rows, settings)), arrow_schema
                )

        # Merging costs far more per byte than Spark assumes, so prevent partition coalescing.
        num_partitions = int(
            texts.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        partitioned = salted.repartition(
            num_partitions, "home", "part"
        ).sortWithinPartitions("home", "part")
        return (
            checkpoint(partitioned.mapInArrow(classify_partition, schema)),
            oversized.count > 0,
        )


def _split_passages(
    passages: DataFrame, window_bytes: int, max_windows: int
) -> DataFrame:
    """Split passages into overlapping chunks of at most ``max_windows`` windows.

    This is needed because a highly repetitive text maps to one bucket over its entire length.
    """
    offsets = sequence(lit(0), octet_length("text") - window_bytes, lit(max_windows))
    chunks = passages.where(octet_length("text") >= window_bytes).withColumn(
        "first", explode(offsets)
    )
    return chunks.select(
        "home",
        "key",
        (col("start") + col("first")).alias("start"),
        substring("text", col("first") + 1, lit(max_windows + window_bytes - 1)).alias(
            "text"
        ),
    )


def _iter_merge_batches(
    rows: Iterable[tuple], min_batch_bytes: int
) -> Iterator[list[tuple]]:
    """Yield batches of whole sub-buckets, each at least ``min_batch_bytes`` except the last."""
    batch, batch_bytes = [], 0
    for _, sub_bucket in groupby(rows, key=itemgetter(0, 1)):
        for row in sub_bucket:
            batch.append(row)
            batch_bytes += len(row[-1])
        if batch_bytes >= min_batch_bytes:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def _classify_spans(
    rows: list[tuple], settings: SubstringDedupSettings
) -> Iterator[dict]:
    passages = [(tuple(key.values()), start, text) for _, _, key, start, text in rows]
    for (_, salt, key, start, text), is_duplicate in zip(
        rows, find_duplicate_windows(passages, settings)
    ):
        boundaries = np.flatnonzero(is_duplicate[1:] != is_duplicate[:-1]) + 1
        for run_start, run_end in zip(
            [0, *boundaries.tolist()], [*boundaries.tolist(), len(is_duplicate)]
        ):
            end = run_end - 1 + settings.min_bytes
            if is_duplicate[run_start] or salt is not None:
                unresolved_text = (
                    None if is_duplicate[run_start] else text[run_start:end]
                )
                yield {
                    "key": key,
                    "start": start + run_start,
                    "end": start + end,
                    "text": unresolved_text,
                }


def _remove_spans(
    text: bytes | None, spans: list[dict] | None
) -> tuple[list[dict], bytes | None]:
    """Merge sorted spans that overlap or are adjacent, and return them with the remaining text."""
    if not spans:
        return [], None
    merged = spans[:1]
    for span in spans[1:]:
        if span["start"] <= merged[-1]["end"]:
            merged[-1]["end"] = max(merged[-1]["end"], span["end"])
        else:
            merged.append(span)
    starts = [0, *(span["end"] for span in merged)]
    ends = [*(span["start"] for span in merged), len(text)]
    return merged, b"".join(text[start:end] for start, end in zip(starts, ends))
