"""Check connected components and set similarity against brute-force results."""

import random
from fractions import Fraction
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F

from quayside.operators import components
from quayside.operators.components import (
    with_component_aggregates,
    with_connected_components,
)
from quayside.operators.similarity import find_candidate_pairs, find_similar_uploads
from quayside.operators.uploads import find_duplicate_uploads
from tests.building import make_df
from tests.comparing import assert_same_rows, collect_rows


def lines_of(spark, files):
    rows = [
        (upload_id, 2 + (upload_id + 1) * line_index, text)
        for upload_id, texts in enumerate(files)
        for line_index, text in enumerate(texts)
    ]
    return make_df(spark, rows, "upload_lines")


@pytest.mark.parametrize("edges_per_task", [0, components.MAX_EDGES_PER_TASK])
def test_connected_components_of_long_chains_stars_and_isolated_nodes(
    spark, monkeypatch, edges_per_task
):
    monkeypatch.setattr(components, "MAX_EDGES_PER_TASK", edges_per_task)
    shuffled = random.Random(0).sample(range(1000, 1400), 400)
    ascending = range(10_000, 60_000)
    edges = [
        *pairwise(ascending),
        *pairwise(shuffled),
        *((2100, n) for n in range(2000, 2101)),
    ]
    groups = [ascending, range(1000, 1400), range(2000, 2101), [-7], [5000]]
    nodes_df = make_df(spark, [(n,) for group in groups for n in group], "n bigint")
    labelled_df = with_connected_components(
        nodes_df, "n", make_df(spark, edges, "a bigint, b bigint")
    )
    expected = [(n, group[0]) for group in groups for n in group]
    assert_same_rows(with_component_aggregates(labelled_df, first=F.min("n")), expected)


def test_duplicate_detection_respects_line_order_and_counts_but_ignores_line_endings(
    spark,
):
    files = [
        ["a", "b", "b"],
        ["b", "a", "b"],
        ["a\r", "", "b", "b"],
        ["a", "b"],
        [""],
        ["\r"],
    ]
    assert_same_rows(find_duplicate_uploads(lines_of(spark, files)), [(2, 0, 3)])


@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(1, 2)])
def test_similar_uploads_match_brute_force_jaccard(spark, threshold):
    rng, files = random.Random(5), [["boilerplate"]]
    for _ in range(150):
        sampled_lines = [text for text in rng.choice(files) if rng.random() < 0.93]
        files.append(
            sampled_lines
            + [str(rng.randrange(80)) for _ in range(rng.choice([0, 1, 1, 2, 6]))]
        )
    expected = [
        (a, b, len(set_a & set_b) / len(set_a | set_b))
        for (a, set_a), (b, set_b) in combinations(enumerate(map(set, files)), 2)
        if set_a and len(set_a & set_b) >= threshold * len(set_a | set_b)
    ]
    assert any(similarity == float(threshold) for *_, similarity in expected)
    assert_same_rows(find_similar_uploads(lines_of(spark, files), threshold), expected)


def test_low_cardinality_lines_produce_few_candidate_pairs(spark):
    rng = random.Random(6)
    sets = [rng.sample(range(200), 30) for _ in range(2000)]
    sets += [lines[:24] for lines in sets[:100]]
    rows = [
        (n, len(lines), str(line)) for n, lines in enumerate(sets) for line in lines
    ]
    candidates_df = find_candidate_pairs(
        make_df(spark, rows, "set_id long, size long, line string"), Fraction(4, 5)
    )
    pairs = set(collect_rows(candidates_df.select("a", "b")))
    assert {(n, 2000 + n) for n in range(100)} <= pairs
    assert len(pairs) < 200
