"""Many-to-one joins that stay parallel when the join key is skewed.

Adaptive query execution splits a skewed partition only if both sides of the join come directly from
a shuffle. A side that was just aggregated by the join key does not: Spark reuses its partitioning,
and all rows of the hot key end up in one task. Null-safe equality hashes the keys differently,
which forces a separate shuffle for that side. It also exposes the side's actual size, so a small
one is broadcast. Null keys match each other, as they do in ``groupBy``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit

from quayside.operators.bloom import (
    KEYS_PER_BLOCK,
    build_sized_bloom_filter,
    probe_rows,
)
from quayside.storage.checkpoints import (
    CheckpointFn,
    MaterializedFrame,
    FrameLike,
    broadcast_if_small,
    is_broadcastable,
    sized,
)

# Caps the bit array of the Bloom filter that ``split_by_candidate_keys`` broadcasts at 16 MB.
MAX_FILTER_BLOCKS = 2**18
# Adding a key to that filter costs about as much as shuffling the keys of this many rows.
FILTER_COST_ROWS = 2
# Types for which equal values always have equal hashes.
HASHED_TYPES = {"string", "binary", "int", "bigint", "date", "timestamp"}


def join_lookup(
    df: DataFrame, lookup: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to ``lookup``, which must have at most one row per key."""
    key_aliases = {name: f"_joined_{name}" for name in key}
    join_conditions = [
        col(name).eqNullSafe(col(alias)) for name, alias in key_aliases.items()
    ]
    return df.join(lookup.withColumnsRenamed(key_aliases), join_conditions, how).drop(
        *key_aliases.values()
    )


def semi_join(df: DataFrame, other: FrameLike, key: Sequence[str]) -> DataFrame:
    """Return the rows whose key occurs in ``other``. Either side may be skewed."""
    return join_lookup(df, _keys(other, key), key, "left_semi")


def anti_join(df: DataFrame, other: FrameLike, key: Sequence[str]) -> DataFrame:
    """Return the rows whose key does not occur in ``other``. Either side may be skewed."""
    return join_lookup(df, _keys(other, key), key, "left_anti")


def semi_join_aggregated(
    aggregated: DataFrame, other: FrameLike, key: Sequence[str]
) -> DataFrame:
    """Semi-join rows that were just aggregated by a non-null key.

    These rows cannot be skewed, so the join reuses the aggregation's shuffle. If ``other`` is small,
    Spark pushes the join below the aggregation, and the rest of the table is never shuffled.
    """
    return aggregated.join(_keys(other, key), list(key), "left_semi")


def split_by_candidate_keys(
    df: DataFrame, other: MaterializedFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows whose key may be in ``other`` and the rest.

    Only the candidates need an exact join. If there are too many keys to broadcast, a Bloom filter
    of bounded size is broadcast instead; the fuller it is, the more candidates are false positives.
    """
    if is_broadcastable(other, *key):
        return semi_join(df, other, key), anti_join(df, other, key)
    left_types, right_types = (
        [dict(side.dtypes)[name] for name in key] for side in (df, other.rows)
    )
    if left_types != right_types or not HASHED_TYPES.issuperset(left_types):
        return df, df.filter("false")
    num_blocks = min(other.count // KEYS_PER_BLOCK + 1, MAX_FILTER_BLOCKS)
    bloom_filter = broadcast(build_sized_bloom_filter(other.rows, key, num_blocks))
    probed = probe_rows(df, bloom_filter, key, lit(num_blocks), "_passes")
    return probed.filter("_passes").drop("_passes"), probed.filter("NOT _passes").drop(
        "_passes"
    )


def prefilter_by_keys(
    df: DataFrame,
    other: DataFrame,
    key: Sequence[str],
    checkpoint_fn: CheckpointFn,
    count: int | None = None,
) -> DataFrame:
    """Return rows whose key may be in ``other``, or all rows if filtering costs more than it saves.

    ``checkpoint_fn`` persists the filtered rows, so reusing them rescans neither side. Both sides
    should be read directly from files. ``df`` is counted first unless its ``count`` is given.
    """
    count = df.count() if count is None else count
    if not count:
        return df
    keys = sized(other.select(*key))
    fits_in_filter = keys.count <= MAX_FILTER_BLOCKS * KEYS_PER_BLOCK
    if keys.fits() or (fits_in_filter and keys.count * FILTER_COST_ROWS <= count):
        return checkpoint_fn(split_by_candidate_keys(df, keys, key)[0])
    return df


def _keys(frame: FrameLike, key: Sequence[str]) -> DataFrame:
    keys = broadcast_if_small(frame, *key)
    # Duplicate keys are harmless in a broadcast, so small key sets skip the deduplication shuffle.
    return keys if is_broadcastable(frame, *key) else keys.distinct()
