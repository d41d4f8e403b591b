"""Tests for embedding near-deduplication, using a brute-force all-pairs reference."""

import math

import numpy as np
import pytest

from quayside.llm import queries
from quayside.llm.collisions import SearchPlan, label_components
from quayside.llm.embeddings import EmbeddingSettings, cluster_embeddings
from tests.building import make_df
from tests.comparing import assert_same_rows
from tests.llm.texts import (
    find_reachable_nodes,
    read_sample_rows,
    with_conflicting_columns,
)

SCHEMA = "vec_id long, embedding array<double>"


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_vectors_with_cosine(rng, vectors, cosine):
    """Generate random unit vectors with exactly the given cosine similarity to ``vectors``."""
    noise = rng.standard_normal(vectors.shape)
    orthogonal = normalize_vectors(
        noise - (noise * vectors).sum(axis=-1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def brute_force_groups(ids, vectors):
    adjacency = normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.95
    components = find_reachable_nodes(len(ids), zip(*np.nonzero(adjacency)))
    return [
        (ids[i], int(adjacency[i].sum()) - 1, min(ids[j] for j in components[i]))
        for i in range(len(ids))
    ]


@pytest.mark.parametrize("tile_size", [1024, 40])
def test_matches_brute_force_with_chains_duplicates_and_skew(spark, tile_size):
    rng = np.random.default_rng(1)
    base_vectors = normalize_vectors(rng.standard_normal((300, 32)))
    chain = [base_vectors[0]]
    for _ in range(30):
        chain.append(make_vectors_with_cosine(rng, chain[-1], 0.96))
    duplicates = np.repeat(base_vectors[1:2], 260, axis=0)
    below_threshold = make_vectors_with_cosine(rng, base_vectors[2:42], 0.949)
    above_threshold = 3 * make_vectors_with_cosine(rng, base_vectors[42:122], 0.97)
    border_points = make_vectors_with_cosine(rng, duplicates[:40], 0.955)
    parts = [
        base_vectors,
        chain,
        below_threshold,
        above_threshold,
        make_vectors_with_cosine(rng, duplicates, 0.995),
        border_points,
        duplicates[:30],
    ]
    vectors = np.concatenate(parts)
    ids = rng.permutation(len(vectors)).tolist()
    input_df = make_df(spark, zip(ids, vectors.tolist()), SCHEMA)
    settings = EmbeddingSettings(recall=0.999999, cell_size=64, tile_size=tile_size)
    assert_same_rows(
        cluster_embeddings(input_df, settings), brute_force_groups(ids, vectors)
    )


def test_matches_brute_force_on_sample_embeddings(spark, sample_dir):
    ids, vectors = zip(
        *read_sample_rows(sample_dir, "embeddings", "vec_id", "embedding")
    )
    expected = [
        (*row, row[0] == row[2]) for row in brute_force_groups(ids, np.array(vectors))
    ]
    assert_same_rows(queries.embedding_dedup(spark, sample_dir), expected)


def test_handles_edge_case_rows(spark, as_if_large):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    duplicates = [
        (21, [1.0, 2.0]),
        (21, [1.0, 2.0]),
        (None, [1e300, 2e300]),
        (20, [1e-300, 2e-300]),
    ]
    singletons = [(22, [1.0, 2.0, 0.0]), (None, [-1.0, -2.0]), (None, None)]
    input_df = with_conflicting_columns(
        make_df(spark, [*enumerate(invalid_vectors), *duplicates, *singletons], SCHEMA),
        "id",
        "vector",
    )
    expected = [
        (vec_id, 0, vec_id) for vec_id, _ in [*enumerate(invalid_vectors), *singletons]
    ]
    assert_same_rows(
        cluster_embeddings(input_df),
        expected + [(vec_id, 3, 20) for vec_id, _ in duplicates],
    )


def test_handles_empty_input(spark):
    assert cluster_embeddings(make_df(spark, [], SCHEMA)).isEmpty()


@pytest.mark.parametrize(
    "count, recall", [(50_000, 0.999), (10**9, 0.999), (50_000, 0.9)]
)
def test_achieves_calibrated_recall_at_threshold(count, recall):
    rng = np.random.default_rng(2)
    plan = SearchPlan.calibrated(count, 0.95, recall, projections=32, cell_size=256)
    left = normalize_vectors(rng.standard_normal((1500, 64)))
    right = make_vectors_with_cosine(rng, left, 0.95)
    shares_cell = [(plan.cells(a) == plan.cells(b)).any() for a, b in zip(left, right)]
    passes_filter = (
        plan.collisions(plan.sketch(left), plan.sketch(right)) >= plan.min_collisions
    )
    assert np.mean(shares_cell & passes_filter.diagonal()) >= recall - 0.003
    assert passes_filter.mean() < 0.002


def test_local_connected_components_match_reference():
    src, dst = np.random.default_rng(3).integers(400, size=(2, 300))
    expected = [
        min(component) for component in find_reachable_nodes(400, zip(src, dst))
    ]
    assert label_components(400, src, dst).tolist() == expected
