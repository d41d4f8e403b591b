"""Plan sequence packing patterns from a histogram of chunk lengths.

All combinations of up to three lengths that fill the window are enumerated, and non-negative least
squares finds the repeat counts that best reproduce the histogram (Krell, Kosec, Perez and
Fitzgibbon, "Efficient sequence packing without cross-contamination", 2021). The counts are rounded,
and the remaining chunks are packed greedily. Lengths are bucketed only for the solver: patterns
use exact lengths, so short chunks pack as tightly as long ones. The cost depends only on the window
size, not on the corpus size.
"""

from collections import Counter

import numpy as np

MAX_PACKING_DEPTH = 3
MAX_UNITS = 512

# The chunk lengths in one sequence, and the number of sequences with that layout.
Pattern = tuple[tuple[int, ...], int]


def plan_patterns(histogram: np.ndarray, max_units: int = MAX_UNITS) -> list[Pattern]:
    """Return patterns that pack exactly ``histogram[n]`` chunks of each length up to the window."""
    window = len(histogram) - 1
    num_buckets = min(window, max_units)
    # Bucket n covers lengths in (edges[n - 1], edges[n]].
    edges = np.arange(num_buckets + 1) * window // num_buckets
    bucket_counts = np.diff(np.cumsum(histogram)[edges], prepend=0)
    combinations = enumerate_exact_packings(num_buckets)
    # Exclude full-window chunks: they need no packing and would dominate the other counts.
    repeats = solve_repeat_counts(combinations, np.append(bucket_counts[:-1], 0))
    remaining, patterns = histogram.copy(), []
    for index in np.argsort(-repeats, kind="stable")[
        : np.count_nonzero(repeats >= 0.5)
    ]:
        length_ranges = [
            range(edges[n], edges[n - 1], -1) for n in combinations[index] if n
        ]
        target_count = int(repeats[index] + 0.5)
        while target_count and (
            lengths := _first_available_lengths(length_ranges, remaining)
        ):
            count = min(target_count, _max_pattern_count(lengths, remaining))
            patterns.append(_allocate_pattern(lengths, count, remaining))
            target_count -= count
    while remaining.any():
        lengths = _greedy_fill(remaining, window)
        patterns.append(
            _allocate_pattern(
                lengths, _max_pattern_count(lengths, remaining), remaining
            )
        )
    return patterns


def enumerate_exact_packings(window: int) -> np.ndarray:
    """Return all length triples that sum to the window, longest first; zero is an unused slot."""
    longest, middle = np.indices((window + 1, window + 1)).reshape(2, -1)
    shortest = window - longest - middle
    is_valid = (longest >= middle) & (middle >= shortest) & (shortest >= 0)
    return np.column_stack([longest, middle, shortest])[is_valid]


def solve_repeat_counts(combinations: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Find the non-negative repeat counts that best fit the histogram, weighted by length.

    Uses the Lawson-Hanson active-set method. It selects no more combinations than there are
    lengths, so the rounding error is small. The full matrix is never materialized, as each column
    has only three entries.
    """
    # Short chunks are easy to pack afterwards, so their residuals get a lower weight.
    weights = np.linspace(0, 1, len(histogram))
    target = weights * histogram
    tolerance = 1e-7 * max(1.0, target.max())
    selected = np.zeros(0, np.intp)
    coefs = np.zeros(0)
    columns = np.zeros((0, len(target)))
    gram = np.zeros((0, 0))
    for _ in range(MAX_PACKING_DEPTH * len(histogram)):
        weighted_residual = weights * (target - coefs @ columns)
        gains = sum(weighted_residual.take(lengths) for lengths in combinations.T)
        gains[selected] = 0
        best = gains.argmax()
        if gains[best] <= tolerance:
            break
        selected = np.append(selected, best)
        coefs = np.append(coefs, 0)
        column = weights * np.bincount(combinations[best], minlength=len(target))
        columns = np.vstack([columns, column])
        gram = np.pad(gram, (0, 1))
        gram[-1] = gram[:, -1] = columns @ column
        gram[-1, -1] += 1e-12
        while ((unconstrained := np.linalg.solve(gram, columns @ target)) <= 0).any():
            # Step towards the unconstrained solution and drop the first coefficient to reach zero.
            blocking = np.flatnonzero(unconstrained <= 0)
            steps = coefs[blocking] / np.maximum(
                coefs[blocking] - unconstrained[blocking], 1e-300
            )
            keep = np.arange(len(selected)) != blocking[steps.argmin()]
            coefs = np.maximum(coefs + steps.min() * (unconstrained - coefs), 0)[keep]
            selected = selected[keep]
            columns = columns[keep]
            gram = gram[np.ix_(keep, keep)]
        coefs = unconstrained
    repeats = np.zeros(len(combinations))
    repeats[selected] = coefs
    return repeats


def _first_available_lengths(
    length_ranges: list[range], remaining: np.ndarray
) -> tuple[int, ...]:
    """Return the first available length in each range, or ``()`` if any range is exhausted."""
    lengths = []
    for candidates in length_ranges:
        lengths.append(
            next((n for n in candidates if remaining[n] > lengths.count(n)), 0)
        )
    return tuple(lengths) if all(lengths) else ()


def _max_pattern_count(lengths: tuple[int, ...], remaining: np.ndarray) -> int:
    return min(
        int(remaining[length]) // count for length, count in Counter(lengths).items()
    )


def _allocate_pattern(
    lengths: tuple[int, ...], count: int, remaining: np.ndarray
) -> Pattern:
    np.subtract.at(remaining, list(lengths), count)
    return lengths, count


def _greedy_fill(remaining: np.ndarray, window: int) -> tuple[int, ...]:
    """Fill one sequence by repeatedly taking the longest remaining chunk that fits."""
    lengths, capacity, max_length = [], window, window
    while len(candidates := np.flatnonzero(remaining[: max_length + 1])):
        length = int(candidates[-1])
        count = min(int(remaining[length]), capacity // length)
        lengths += [length] * count
        capacity -= length * count
        max_length = min(capacity, length - 1)
    return tuple(lengths)
