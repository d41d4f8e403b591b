"""Tests for substring deduplication and the underlying BWT merge, checked against brute force."""

import hashlib
import os
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quayside.llm import bwt, queries
from quayside.llm.anchors import find_anchor_runs
from quayside.llm.repeats import SubstringDedupSettings, remove_duplicate_substrings
from tests.comparing import assert_same_rows
from tests.llm.texts import make_documents_df, random_text, read_sample_rows

STRINGS = st.lists(st.sampled_from([0, 97, 97, 98, 255]), max_size=20).map(bytes)


def brute_force_repeats(rows, min_bytes):
    """Return (ID, removed span starts, removed span ends, retained bytes) per row, in order."""
    seen, results = set(), {}
    for doc_id, text in dict.fromkeys(rows):
        content = (text or "").encode()
        mask = bytearray(len(content))
        for start in range(len(content) - min_bytes + 1):
            if content[start : start + min_bytes] in seen:
                mask[start : start + min_bytes] = b"\1" * min_bytes
            seen.add(content[start : start + min_bytes])
        spans = [match.span() for match in re.finditer(b"\1+", mask)]
        retained = bytes(
            byte for byte, is_duplicate in zip(content, mask) if not is_duplicate
        )
        results[doc_id, text] = (
            doc_id,
            tuple(s for s, _ in spans),
            tuple(e for _, e in spans),
            retained,
        )
    return [results[row] for row in rows]


def assert_matches_brute_force(spark, rows, dedup_settings=SubstringDedupSettings()):
    result_df = remove_duplicate_substrings(
        make_documents_df(spark, rows, "removed", "kept"), dedup_settings
    )
    actual_df = result_df.select("doc_id", "removed.start", "removed.end", "kept")
    assert_same_rows(actual_df, brute_force_repeats(rows, dedup_settings.min_bytes))


@settings(deadline=None)
@given(
    st.lists(st.lists(STRINGS, min_size=1, max_size=4), min_size=1, max_size=4),
    st.integers(1, 25),
)
def test_bwt_merge_returns_suffix_order_and_common_prefix_lengths(shards, depth):
    merged = bwt.merge([bwt.transform(shard) for shard in shards], depth)
    suffixes = [
        text[n : n + depth]
        for shard in shards
        for text in shard
        for n in range(len(text) + 1)
    ]
    ordered = [suffixes[position] for position in merged.places]
    assert sorted(merged.places) == list(range(len(suffixes)))
    assert ordered == sorted(suffixes)
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *ordered], ordered)
    ]
    assert merged.common.tolist() == expected_lcp


@settings(deadline=None)
@given(st.text("ab", min_size=12, max_size=60), st.integers(1, 12))
def test_duplicate_windows_share_a_recurring_anchor(text, anchor_bytes):
    anchors, _, window_counts, occurrences = find_anchor_runs(
        text.encode(), 12, anchor_bytes
    )
    anchors_by_window = {}
    for start, anchor in enumerate(anchors.repeat(window_counts)):
        anchors_by_window.setdefault(text[start : start + 12], []).append(anchor)
    assert window_counts.sum() == len(text) - 11
    for window_anchors in anchors_by_window.values():
        assert len(set(window_anchors)) == 1
        assert occurrences[anchors == window_anchors[0]].sum() >= min(
            len(window_anchors), 2
        )


def test_sample_documents_match_brute_force(spark, sample_dir):
    rows = sorted(read_sample_rows(sample_dir, "documents", "doc_id", "text"))
    expected = [
        (
            doc_id,
            size,
            size - len(retained),
            len(starts),
            hashlib.sha256(retained).hexdigest(),
        )
        for (doc_id, starts, _, retained), size in zip(
            brute_force_repeats(rows, 100), (len(t.encode()) for _, t in rows)
        )
    ]
    assert_same_rows(queries.suffix_dedup(spark, sample_dir), expected)


def test_edge_case_rows(spark):
    passage = "x" + "".join(random.Random(1).choices("abc", k=98)) + "y"
    long_text = random_text(1, 30_000)
    rows = [
        (-5, f"1{passage}1"),
        (1, None),
        (2, ""),
        (3, f"2{passage[:-1]}2"),
        (4, f"3{passage}{passage}3"),
        (5, "a" * 100),
        (6, "b" * 101),
        (7, "na" * 40_000),
        (8, long_text),
        (8, long_text),
        (9, long_text[:700] + "é" + long_text[701:90_000]),
        (10, random_text(2, 40) + "é"),
        (11, random_text(2, 40) + "è"),
        (None, "\0" + passage),
    ]
    assert_matches_brute_force(spark, rows)


def test_shared_passage_is_kept_once_across_texts_with_same_id(spark):
    rows = [(1, random_text(1, 40) + ending) for ending in "!?"]
    assert_same_rows(
        remove_duplicate_substrings(make_documents_df(spark, rows)).selectExpr(
            "size(removed)"
        ),
        [(0,), (1,)],
    )


@pytest.mark.parametrize("alphabet", ["ab", "abcdefgh"])
def test_splitting_oversized_buckets_preserves_result(spark, as_if_large, alphabet):
    rng = random.Random(4)
    original = rng.choices(alphabet, k=120)
    edited = [
        "".join(c if rng.random() > 0.02 else "#" for c in original) for _ in range(150)
    ]
    unrelated = ["".join(rng.choices(alphabet, k=80)) for _ in range(60)]
    rows = list(enumerate(rng.sample(edited + unrelated, 210)))
    assert_matches_brute_force(
        spark,
        rows,
        SubstringDedupSettings(min_bytes=14, anchor_bytes=5, merge_bytes=2048),
    )


def test_empty_input(spark):
    assert remove_duplicate_substrings(make_documents_df(spark, [])).isEmpty()
