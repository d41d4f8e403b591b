"""Near-duplicate detection with SimHash, using pigeonhole blocking to find similar fingerprints.

A fingerprint is split into ``max_distance + key_blocks`` blocks. Two fingerprints within Hamming
distance ``max_distance`` match on at least ``key_blocks`` whole blocks, so joining on every
combination of that many blocks finds every pair (Manku, Jain and Das Sarma, "Detecting
near-duplicates for web crawling", 2007). The default of three blocks out of six gives 32-bit join
keys, which limits random collisions to a few per fingerprint in a corpus of tens of billions.

Only distinct fingerprints are joined, so exact duplicates add no join cost. Skewed buckets are
salted.
"""

from dataclasses import dataclass
from functools import partial
from itertools import combinations, islice, pairwise, repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bit_count,
    ceil,
    col,
    count_if,
    explode,
    expr,
    lit,
    pmod,
    posexplode,
    sequence,
    xxhash64,
)
from xxhash import xxh64_intdigest

from quayside.llm.frames import (
    document_key,
    make_arrow_udf,
    id_from_key,
    unique_column_name,
    utf8,
)
from quayside.operators.components import (
    with_component_aggregates,
    with_connected_components,
)
from quayside.operators.joins import join_lookup
from quayside.storage.checkpoints import checkpoint, materialize_with_stats

BITS = 64
HASH_SEED = 42
SHINGLE_BATCH_SIZE = 16_384


@dataclass(frozen=True)
class SimHashSettings:
    """Near-duplicate criteria (the first two fields) and tuning for the distributed join."""

    shingle_words: int = 3
    max_distance: int = 3
    key_blocks: int = 3
    bucket_capacity: int = 2_000

    def key_masks(self) -> list[int]:
        """Return a signed bitmask for each combination of ``key_blocks`` blocks."""
        num_blocks = self.max_distance + self.key_blocks
        boundaries = (BITS * block // num_blocks for block in range(num_blocks + 1))
        block_masks = [(1 << end) - (1 << start) for start, end in pairwise(boundaries)]
        masks = map(sum, combinations(block_masks, self.key_blocks))
        return [mask - (1 << BITS) if mask >> (BITS - 1) else mask for mask in masks]


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash of a UTF-8 text as a signed integer.

    Text is ASCII-lowercased and split on ASCII whitespace. A bit is set if it is set in the XXH64
    of more than half the shingles, counting duplicates. A text with fewer than ``shingle_words``
    words forms a single shingle, and a text with no words hashes to zero.
    """
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(HASH_SEED))
    bit_counts = np.zeros(BITS, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, SHINGLE_BATCH_SIZE), "<u8")):
        bits = np.unpackbits(batch.view(np.uint8), bitorder="little").reshape(-1, BITS)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        num_shingles += len(batch)
    majority = np.packbits(2 * bit_counts > num_shingles, bitorder="little")
    return int.from_bytes(majority.tobytes(), "little", signed=True)


def cluster_near_duplicates(
    documents: DataFrame,
    settings: SimHashSettings = SimHashSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id, ``fingerprint`` and ``component_id`` of each input row.

    ``component_id`` is the smallest id in the row's connected component, including its own. Texts
    that are null or have no words get fingerprint zero and are matched like any other. Rows that
    share an id are clustered independently by their text. Rows with a null id are matched too, but
    ``component_id`` is null only if every id in the cluster is null. Texts are never truncated,
    other columns are ignored, and empty input gives empty output.
    """
    return _with_group_leaders(documents, settings, id_column, text_column).select(
        id_from_key(col("key")).alias(id_column),
        "fingerprint",
        id_from_key(col("leader")).alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    settings: SimHashSettings = SimHashSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row, with the smallest id, per ``cluster_near_duplicates`` cluster.

    Ties on id are broken by text hash. All columns are preserved. Texts are shuffled only if the
    set of keys to drop is too large to broadcast.
    """
    key_column = unique_column_name(documents, "_key")
    is_leader = col("leads")
    clustered = _with_group_leaders(documents, settings, id_column, text_column)
    key_counts = clustered.groupBy(
        col("key").alias(key_column), expr("key = leader AS leads")
    ).count()
    duplicate_keys = materialize_with_stats(
        key_counts.filter("NOT leads OR count > 1"),
        repeated_leaders=count_if(is_leader),
    )
    keyed = documents.withColumn(key_column, document_key(id_column, text_column))
    deduplicated = keyed.join(
        duplicate_keys.for_join(key_column), key_column, "left_anti"
    )
    if duplicate_keys.figures["repeated_leaders"]:
        duplicate_leaders = keyed.join(
            duplicate_keys.part_for_join(is_leader, key_column), key_column, "left_semi"
        )
        deduplicated = deduplicated.unionByName(
            duplicate_leaders.dropDuplicates([key_column])
        )
    return deduplicated.drop(key_column)


def find_near_duplicate_pairs(
    fingerprints: DataFrame, settings: SimHashSettings
) -> DataFrame:
    """Given distinct ``fingerprint`` values, return each pair ``a < b`` within ``max_distance`` once."""
    masks = settings.key_masks()
    bucket_key = ["choice", "blocks"]
    keyed = fingerprints.select(
        "fingerprint",
        posexplode(_apply_masks(col("fingerprint"), masks)).alias(*bucket_key),
    )
    bucket_sizes = keyed.groupBy(*bucket_key).count().filter("count > 1")
    num_salts = ceil(col("count") / settings.bucket_capacity).alias("salts")
    candidates = checkpoint(
        join_lookup(keyed, bucket_sizes.select(*bucket_key, num_salts), bucket_key)
    )

    salt = pmod(xxhash64("fingerprint"), col("salts"))
    all_salts = explode(sequence(lit(0).cast("long"), col("salts") - 1))
    left = candidates.select(
        *bucket_key, salt.alias("salt"), col("fingerprint").alias("a")
    )
    right = candidates.select(
        *bucket_key, all_salts.alias("salt"), col("fingerprint").alias("b")
    )
    differing_bits = col("a").bitwiseXOR(col("b"))
    first_match_index = array_position(_apply_masks(differing_bits, masks), 0) - 1
    return (
        left.join(right, [*bucket_key, "salt"])
        .filter(
            (col("a") < col("b")) & (bit_count(differing_bits) <= settings.max_distance)
        )
        .filter(col("choice") == first_match_index)
        .select("a", "b")
    )


def _apply_masks(value: Column, masks: list[int]) -> Column:
    return array(*(value.bitwiseAND(lit(mask)) for mask in masks))


def _with_group_leaders(
    documents: DataFrame, settings: SimHashSettings, id_column: str, text_column: str
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and ``leader`` (its cluster's smallest key)."""
    fingerprint_fn = partial(fingerprint, shingle_words=settings.shingle_words)
    simhash = make_arrow_udf(documents.sparkSession, fingerprint_fn, "long")(
        utf8(text_column)
    )
    key = document_key(id_column, text_column)
    fingerprints = checkpoint(
        documents.select(key.alias("key"), simhash.alias("fingerprint"))
    )
    distinct = checkpoint(
        fingerprints.groupBy("fingerprint").agg(F.min("key").alias("first"))
    )
    components = with_connected_components(
        distinct, "fingerprint", find_near_duplicate_pairs(distinct, settings)
    )
    leaders = with_component_aggregates(components, leader=F.min("first")).drop("first")
    return join_lookup(fingerprints, leaders, ["fingerprint"])
