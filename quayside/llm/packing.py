"""Pack documents into fixed-length training sequences.

Documents are tokenized and split into chunks. Only the histogram of chunk lengths is collected to
the driver, where it is used to plan packing patterns (see ``packing_plan``). Each chunk is then
assigned a sequence and an offset based on its rank among chunks of the same length.
"""

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    get,
    lit,
    monotonically_increasing_id,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from quayside.llm.frames import (
    join_annotations,
    prepare_workers,
    unique_column_name,
    store,
    utf8,
)
from quayside.llm.packing_plan import MAX_UNITS, Pattern, plan_patterns
from quayside.llm.tokens import ID_BYTES, Vocabulary
from quayside.operators.running import (
    with_search_sorted_index,
    row_count,
    with_running_aggregates,
)
from quayside.storage.checkpoints import materialize_with_stats

TEXT_BATCH_BYTES = 2 * 1024 * 1024
_CHUNK_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("doc_id", "start", "length", "doc_tokens")]
    + [("ids", pa.binary())]
)
_SLOT_FIELDS = ("first_rank", "first_sequence", "first_offset", "per_sequence")
_SLOTS_SCHEMA = pa.schema(
    [("length", pa.int64())] + [(name, pa.list_(pa.int64())) for name in _SLOT_FIELDS]
)


@dataclass(frozen=True)
class PackingSettings:
    """The sequence length in tokens and the solver's number of equal-width length buckets.

    The solver places at most three chunks per sequence, each wasting half a bucket width on
    average. A higher ``max_units`` packs more tightly but takes longer to plan.
    """

    window: int = 4096
    max_units: int = MAX_UNITS


def chunk_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    settings: PackingSettings = PackingSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each text, append the end token, and split into full windows and a remainder.

    Each chunk has ``doc_id``, ``start`` (its token offset in the document), ``length``,
    ``doc_tokens`` and ``ids`` (token ids as little-endian uint32). A null or empty text yields only
    the end token. Rows with null or duplicate ids are chunked too. Other columns are ignored, and
    empty input yields no chunks.
    """
    prepare_workers(documents.sparkSession)

    def chunk_partition(batches):
        for doc_ids, texts in _rebatch_by_size(batches):
            chunks = []
            for doc_id, token_bytes in zip(
                doc_ids.to_pylist(), vocabulary.encode(texts)
            ):
                num_tokens = len(token_bytes) // ID_BYTES
                for start in range(0, num_tokens, settings.window):
                    end = min(start + settings.window, num_tokens)
                    chunk_bytes = token_bytes[start * ID_BYTES : end * ID_BYTES]
                    chunks.append((doc_id, start, end - start, num_tokens, chunk_bytes))
            yield pa.record_batch(list(zip(*chunks)), schema=_CHUNK_SCHEMA)
        # Workers are reused across tasks, and Arrow's pool would otherwise retain freed memory.
        pa.default_memory_pool().release_unused()

    return documents.select(col(id_column).cast("long"), utf8(text_column)).mapInArrow(
        chunk_partition,
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )


def pack_chunks(
    chunks: DataFrame, settings: PackingSettings = PackingSettings()
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset``, both zero-based and without gaps.

    Only ``length`` is read; it must be between 1 and the window size. The order of equal-length
    chunks is unspecified, and duplicate rows are assigned separately. Existing ``sequence_id`` and
    ``offset`` columns are replaced; other columns pass through.
    """
    id_column = unique_column_name(chunks, "_piece")
    stored = store(chunks.withColumn(id_column, monotonically_increasing_id()))
    lengths = stored.select(
        col(id_column).alias("key"), xxhash64(id_column).alias("draw"), "length"
    )
    slots = _build_slot_table(
        plan_patterns(_length_histogram(lengths, settings.window), settings.max_units)
    )
    max_slots = pc.max(pc.list_value_length(slots["first_rank"])).as_py() or 0

    ranked = with_running_aggregates(
        lengths, ["length"], ["draw", "key"], before={"rank": row_count()}
    )
    joined = ranked.join(
        broadcast(chunks.sparkSession.createDataFrame(slots)), "length"
    )
    indexed = with_search_sorted_index(
        joined, "begun", "first_rank", col("rank"), max_slots
    )
    assigned = indexed.withColumns(
        {name: get(name, col("begun") - 1) for name in _SLOT_FIELDS}
    )
    positions = assigned.selectExpr(
        "key",
        "first_sequence + (rank - first_rank) div per_sequence AS sequence_id",
        "first_offset + (rank - first_rank) % per_sequence * length AS offset",
    )
    return join_annotations(
        stored, col(id_column), materialize_with_stats(positions).for_join()
    ).drop(id_column)


def assemble_sequences(
    packed_chunks: DataFrame,
    settings: PackingSettings = PackingSettings(),
    padding_id: int = 0,
) -> DataFrame:
    """Return one row per sequence, with its ``ids`` and its ``tokens`` and ``padding`` counts.

    ``doc_ids``, ``starts`` and ``lengths`` describe its chunks in order. A sequence is padded to
    the window size unless its length is a power of two.
    """
    chunk = struct("offset", "doc_id", "start", "length", "ids")
    # Map-side aggregation would sort all token ids again without reducing the shuffle size.
    repartitioned = packed_chunks.repartition("sequence_id")
    grouped = repartitioned.groupBy("sequence_id").agg(
        F.sum("length").alias("tokens"), sort_array(collect_list(chunk)).alias("pieces")
    )
    num_tokens = col("tokens")
    padded_length = when(bit_count(num_tokens) == 1, num_tokens).otherwise(
        settings.window
    )
    token_bytes = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    padding_bytes = lit(padding_id.to_bytes(ID_BYTES, "little"))
    return grouped.select(
        "sequence_id",
        "tokens",
        (padded_length - num_tokens).alias("padding"),
        *(
            col(f"pieces.{name}").alias(f"{name}s")
            for name in ("doc_id", "start", "length")
        ),
        rpad(token_bytes, (padded_length * ID_BYTES).cast("int"), padding_bytes).alias(
            "ids"
        ),
    )


def _rebatch_by_size(batches: Iterable[pa.RecordBatch]) -> Iterator[list[pa.Array]]:
    """Yield the id and text columns in batches of similar byte size, without splitting texts."""
    for batch in batches:
        batch_ids = np.cumsum(pc.binary_length(batch[1]).to_numpy()) // TEXT_BATCH_BYTES
        boundaries = [*np.unique(batch_ids, return_index=True)[1], len(batch_ids)]
        yield from (batch[start:end].columns for start, end in pairwise(boundaries))


def _length_histogram(chunks: DataFrame, window: int) -> np.ndarray:
    histogram = np.zeros(window + 1, np.int64)
    length_or_zero = when(col("length").between(1, window), col("length")).otherwise(0)
    for length, count in chunks.groupBy(length_or_zero).count().collect():
        histogram[length] = count
    if histogram[0]:
        raise ValueError(f"{histogram[0]} pieces have no length from 1 to {window}")
    return histogram


def _build_slot_table(patterns: list[Pattern]) -> pa.Table:
    """Map ranks to slots for each length, as parallel lists bounded by the window size."""
    slots = {}
    next_rank = Counter()
    first_sequence = 0
    for lengths, count in patterns:
        first_offset = 0
        for length, per_sequence in Counter(lengths).items():
            slot = (next_rank[length], first_sequence, first_offset, per_sequence)
            slots.setdefault(length, []).append(slot)
            next_rank[length] += count * per_sequence
            first_offset += length * per_sequence
        first_sequence += count
    rows = [
        dict(zip(_SLOTS_SCHEMA.names, (length, *zip(*entries))))
        for length, entries in slots.items()
    ]
    return pa.Table.from_pylist(rows, _SLOTS_SCHEMA)
