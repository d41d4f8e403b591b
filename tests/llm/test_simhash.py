"""Tests for SimHash clustering, checked against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import pytest
import xxhash

from quayside.llm import queries
from quayside.llm.simhash import (
    SimHashSettings,
    find_near_duplicate_pairs,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.building import make_df
from tests.comparing import assert_same_rows, plan_of, collect_rows
from tests.llm.texts import (
    make_documents_df,
    find_reachable_nodes,
    random_text,
    read_sample_rows,
)

LONG_TEXT = random_text(1, 40_000)
EDGE_CASE_ROWS = [
    (9, LONG_TEXT),
    (4, LONG_TEXT + " and a coda"),
    (1, None),
    (2, ""),
    (3, " \t\n\x0b\x0c\r"),
    (5, "One TWO"),
    (6, "one\ttwo "),
    (6, "one\ttwo "),
    (7, "École\N{NO-BREAK SPACE}x"),
    (7, "école x"),
    (None, "ONE two"),
    (None, random_text(2, 30)),
]


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        f"{xxhash.xxh64(shingle, seed=42).intdigest():064b}" for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def reference_groups(rows):
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    pairs = combinations(range(len(rows)), 2)
    clusters = find_reachable_nodes(
        len(rows),
        (
            p
            for p in pairs
            if (fingerprints[p[0]] ^ fingerprints[p[1]]).bit_count() <= 3
        ),
    )
    cluster_ids = [
        min({rows[n][0] for n in cluster} - {None}, default=None)
        for cluster in clusters
    ]
    return [
        (doc_id, fingerprint, cluster_id)
        for (doc_id, _), fingerprint, cluster_id in zip(rows, fingerprints, cluster_ids)
    ]


def test_sample_documents_match_brute_force(spark, sample_dir):
    expected = reference_groups(
        read_sample_rows(sample_dir, "documents", "doc_id", "text")
    )
    assert any(doc_id != cluster_id for doc_id, _, cluster_id in expected)
    expected_hex = [
        (doc_id, f"{fingerprint:016x}", cluster_id)
        for doc_id, fingerprint, cluster_id in expected
    ]
    assert_same_rows(queries.simhash_dedup(spark, sample_dir), expected_hex)


def test_edge_case_rows(spark, as_if_large):
    actual = collect_rows(
        cluster_near_duplicates(
            make_documents_df(spark, EDGE_CASE_ROWS, "component_id")
        )
    )
    actual_unsigned = [
        (doc_id, fingerprint % 2**64, cluster_id)
        for doc_id, fingerprint, cluster_id in actual
    ]
    assert sorted(actual_unsigned, key=repr) == sorted(
        reference_groups(EDGE_CASE_ROWS), key=repr
    )


@pytest.mark.parametrize("large", [False, True])
def test_keeps_exactly_one_row_per_cluster(spark, request, large):
    if large:
        request.getfixturevalue("as_if_large")
    input_df = make_documents_df(spark, EDGE_CASE_ROWS)
    deduped_df = drop_near_duplicates(input_df)
    assert deduped_df.columns == input_df.columns
    assert_same_rows(
        deduped_df.select("doc_id", "text"),
        [EDGE_CASE_ROWS[n] for n in (1, 2, 5, 8, 9, 11)],
    )


def test_dropping_few_duplicates_does_not_shuffle_text(spark):
    input_df = make_df(
        spark,
        [(n, random_text(n % 8, 40)) for n in range(10)],
        "doc_id long, text string",
    )
    deduped_df = drop_near_duplicates(input_df)
    assert not re.search(r"\bExchange", plan_of(deduped_df))
    assert_same_rows(deduped_df.select("doc_id"), [(n,) for n in range(8)])


def test_empty_input(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).isEmpty()


@pytest.mark.parametrize(
    "settings", [SimHashSettings(bucket_capacity=20), SimHashSettings(3, 5, 1)]
)
def test_blocking_finds_each_near_duplicate_pair_once_with_salted_buckets(
    spark, settings
):
    rng = random.Random(3)
    centres = [rng.getrandbits(64) for _ in range(3)]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
        for _ in range(500)
    ]
    fingerprints = sorted({(rng.choice(centres) ^ mask) - 2**63 for mask in flip_masks})
    pairs = combinations(fingerprints, 2)
    expected = [
        (a, b)
        for a, b in pairs
        if ((a ^ b) % 2**64).bit_count() <= settings.max_distance
    ]
    input_df = make_df(
        spark, [(fingerprint,) for fingerprint in fingerprints], "fingerprint long"
    )
    assert_same_rows(find_near_duplicate_pairs(input_df, settings), expected)
