"""Per-shard Burrows-Wheeler transforms (BWTs), merged by interleave refinement.

A merge computes the interleave of the shards' rows without reordering any shard or reading the
text (Holt and McMillan, "Merging of multi-string BWTs with applications", 2014). Rows that are
still tied form a block, and each pass splits the blocks by following the BWTs' row-to-row
pointers. The paper follows one pointer per pass. This implementation uses pointer doubling, so a
depth of 100 takes seven passes instead of a hundred. The blocks from earlier passes are then used
to compute the longest common prefix (LCP) lengths.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# End-of-string symbol; byte b is encoded as b + 1. Terminators are distinct: earlier ones rank lower.
TERMINATOR = 0


@dataclass(frozen=True)
class Transform:
    """A shard's BWT and suffix array: each sorted suffix's preceding symbol and start offset."""

    symbols: np.ndarray
    places: np.ndarray


@dataclass(frozen=True)
class Merged:
    """The suffixes of several shards, sorted up to the merge depth.

    ``places`` holds offsets into the concatenated shards. ``common`` is the LCP array: the length
    of the prefix each suffix shares with the previous one, capped at the merge depth.
    """

    places: np.ndarray
    common: np.ndarray


class _Level(NamedTuple):
    """Each row's global block id by its first ``depth`` symbols, and the row that far ahead."""

    depth: int
    blocks: np.ndarray
    later: np.ndarray


def transform(strings: Sequence[bytes]) -> Transform:
    """Compute the BWT of one shard: the concatenated strings, each followed by a terminator."""
    ends = np.cumsum([len(string) + 1 for string in strings]) - 1
    text = np.frombuffer(b"\0".join([*strings, b""]), np.uint8).astype(np.uint16) + 1
    text[ends] = TERMINATOR
    ranks = text.astype(np.int64) + len(strings)
    ranks[ends] = np.arange(len(strings))
    suffix_array = _sort_suffixes(ranks)
    return Transform(text[suffix_array - 1], suffix_array)


def merge(shards: Sequence[Transform], depth: int) -> Merged:
    """Merge the shards' suffixes, ordering them by at least their first ``depth`` symbols."""
    sizes = [len(shard.symbols) for shard in shards]
    shard_offsets = list(zip(shards, np.cumsum(sizes) - sizes))
    # Inverse LF mapping: the n-th row starting with a symbol maps to the n-th row preceded by it.
    next_rows = np.concatenate(
        [
            shard.symbols.argsort(kind="stable") + offset
            for shard, offset in shard_offsets
        ]
    )
    first_symbols = np.concatenate([shard.symbols for shard in shards]).take(next_rows)
    ends = np.flatnonzero(first_symbols == TERMINATOR)
    blocks = first_symbols.astype(np.int64) + len(ends)
    next_rows[ends], blocks[ends] = ends, np.arange(len(ends))

    levels = [_Level(1, blocks, next_rows)]
    while len(levels) == 1 or levels[-1].depth < depth:
        interleave, next_level = _refine(levels[-1])
        levels.append(next_level)
    positions = np.concatenate(
        [shard.places + offset for shard, offset in shard_offsets]
    )
    return Merged(
        positions.take(interleave),
        np.minimum(_common_prefix_lengths(interleave, levels), depth),
    )


def _refine(level: _Level) -> tuple[np.ndarray, _Level]:
    """Compute the interleave and blocks at twice the current depth."""
    keys = level.blocks << 32 | level.blocks.take(level.later)
    # Each shard's keys are already sorted, so NumPy's stable sort only has to merge the runs.
    interleave = keys.argsort(kind="stable")
    keys = keys.take(interleave)
    blocks = np.zeros_like(keys)
    blocks[interleave[1:]] = np.cumsum(keys[1:] != keys[:-1])
    return interleave, _Level(2 * level.depth, blocks, level.later.take(level.later))


def _common_prefix_lengths(interleave: np.ndarray, levels: list[_Level]) -> np.ndarray:
    """Compute each row's LCP length with the previous row, capped at the deepest level's depth."""
    *shallower_levels, deepest_level = levels
    blocks = deepest_level.blocks.take(interleave)
    boundaries = np.flatnonzero(blocks[1:] != blocks[:-1]) + 1
    prev_rows = interleave.take(boundaries - 1)
    curr_rows = interleave.take(boundaries)
    lengths = np.zeros(len(boundaries), np.int64)
    for level in reversed(shallower_levels):
        matches = np.flatnonzero(
            level.blocks.take(prev_rows) == level.blocks.take(curr_rows)
        )
        lengths[matches] += level.depth
        prev_rows[matches] = level.later.take(prev_rows.take(matches))
        curr_rows[matches] = level.later.take(curr_rows.take(matches))
    lcp = np.full(len(interleave), deepest_level.depth)
    lcp[0], lcp[boundaries] = 0, lengths
    return lcp


def _sort_suffixes(ranks: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, packing as many ranks into each key as fit."""
    num_suffixes, prefix_length = len(ranks), 1
    while True:
        bits_per_rank = max(1, int(ranks.max()).bit_length())
        keys = ranks.copy()
        ranks_per_key = 63 // bits_per_rank
        for shift in range(prefix_length, ranks_per_key * prefix_length, prefix_length):
            keys <<= bits_per_rank
            keys[: max(0, num_suffixes - shift)] |= ranks[shift:]
        order = keys.argsort()
        keys = keys.take(order)
        ranks[order[0]] = 0
        ranks[order[1:]] = np.cumsum(keys[1:] != keys[:-1])
        if ranks[order[-1]] == num_suffixes - 1:
            return order
        prefix_length *= ranks_per_key
