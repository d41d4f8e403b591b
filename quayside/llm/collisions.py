"""LSH collision counting over sorted one-dimensional projections, for one block of vectors.

Under a Gaussian projection, the difference between two unit vectors is normally distributed with
standard deviation equal to their distance. A window centered on the query therefore contains a
neighbor with known probability, and the number of such collisions is binomial (Huang et al.,
"Query-aware locality-sensitive hashing for approximate nearest neighbor search", 2015).
"""

import math
from dataclasses import dataclass
from functools import cache
from itertools import accumulate, pairwise

import numpy as np

# Window half-width, in standard deviations of the projected difference of a pair at the threshold.
WINDOW_DEVIATIONS = 1.5
# Quantization scale: sketches store each projection in one byte, in steps of 1 / STEPS_PER_UNIT.
STEPS_PER_UNIT = 32


@dataclass(frozen=True)
class SearchPlan:
    """LSH parameters (cells, windows and collision count) needed to reach a target recall."""

    threshold: float
    tables: int
    cell_bits: int
    projections: int
    half_width: int
    min_collisions: int

    @classmethod
    def calibrated(
        cls,
        count: int,
        threshold: float,
        recall: float,
        projections: int,
        cell_size: int,
    ) -> "SearchPlan":
        """Build a plan for ``count`` vectors that achieves ``recall`` for pairs at the threshold.

        The false negative budget is split evenly between cell assignment and collision counting.
        """
        miss_budget = (1 - recall) / 2
        cell_bits = math.ceil(math.log2(max(count / cell_size, 2)))
        cell_miss_prob = 1 - (1 - math.acos(threshold) / math.pi) ** cell_bits
        num_tables = (
            math.ceil(math.log(miss_budget) / math.log(cell_miss_prob))
            if cell_miss_prob
            else 1
        )

        collision_prob = math.erf(WINDOW_DEVIATIONS / math.sqrt(2))
        collision_cdf = accumulate(
            math.comb(projections, n)
            * collision_prob**n
            * (1 - collision_prob) ** (projections - n)
            for n in range(projections + 1)
        )
        min_collisions = next(
            n for n, prob in enumerate(collision_cdf) if prob > miss_budget
        )
        # Add one step to compensate for quantization error in the sketches.
        half_width = (
            int(STEPS_PER_UNIT * WINDOW_DEVIATIONS * math.sqrt(2 - 2 * threshold)) + 1
        )
        return cls(
            threshold, num_tables, cell_bits, projections, half_width, min_collisions
        )

    def cells(self, vector: np.ndarray) -> np.ndarray:
        """Return the vector's cell id per hash table, encoding its projection signs and dimension."""
        signs = (
            vector @ _random_projections(len(vector), self.tables * self.cell_bits, 0)
            > 0
        )
        codes = signs.reshape(self.tables, self.cell_bits) @ (
            1 << np.arange(self.cell_bits)
        )
        return codes | len(vector) << self.cell_bits

    def sketch(self, unit_vector: np.ndarray) -> np.ndarray:
        """Return the int8-quantized projections used for collision counting."""
        projected = unit_vector @ _random_projections(
            unit_vector.shape[-1], self.projections, 1
        )
        return np.rint(projected * STEPS_PER_UNIT).clip(-127, 127).astype(np.int8)

    def collisions(self, queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """For each pair of sketches, count the query's windows that contain the candidate."""
        counts = np.zeros(
            (len(queries), len(candidates)), np.min_scalar_type(self.projections)
        )
        rank_dtype = np.min_scalar_type(2 * len(candidates))
        sort_indices = candidates.T.argsort(kind="stable")
        sorted_projections = np.take_along_axis(candidates.T, sort_indices, 1)
        ranks = sort_indices.argsort().astype(rank_dtype)
        centers = queries.T.astype(np.int16)
        windows = np.stack(
            [centers - self.half_width, centers + self.half_width + 1], axis=1
        )
        for projection, candidate_ranks, bounds in zip(
            sorted_projections, ranks, windows
        ):
            start, end = projection.searchsorted(bounds).astype(rank_dtype)[:, :, None]
            # Unsigned subtraction wraps around, so one comparison checks both window bounds.
            counts += candidate_ranks - start < end - start
        return counts


def cosine_similarities(
    vectors: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the cosine similarity of each pair of vector indices. ``left`` must be sorted."""
    norms = np.linalg.norm(vectors, axis=1)
    dot_products = np.empty(len(left))
    for start, end in pairwise([*np.unique(left, return_index=True)[1], len(left)]):
        dot_products[start:end] = vectors[right[start:end]] @ vectors[left[start]]
    return dot_products / (norms[left] * norms[right])


def label_components(count: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each of ``count`` nodes with the lowest node id in its connected component.

    ``src`` and ``dst`` hold the endpoints of the undirected edges.
    """
    labels = np.arange(count)
    while (is_unmerged := labels[src] != labels[dst]).any():
        src = labels[src[is_unmerged]]
        dst = labels[dst[is_unmerged]]
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels


@cache
def _random_projections(dimension: int, count: int, seed: int) -> np.ndarray:
    return np.random.default_rng([seed, dimension]).standard_normal((dimension, count))
