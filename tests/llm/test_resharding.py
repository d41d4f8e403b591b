"""Tests for resharding: check min-cost flow against brute force and rewrites by round trip."""

import zlib
from collections import Counter
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest

from quayside.llm import queries
from quayside.llm.flow import solve_min_cost_flow
from quayside.llm.resharding import Layout
from quayside.storage.folders import Folder
from tests.building import make_arrow_table
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.texts import read_sample_rows

SCHEMA = "doc_id long, text string, shard string, key string, _metadata string, _origin string"


def stored(spark, table_dir, *rows_per_file, **options):
    table_dir.mkdir()
    for index, rows in enumerate(rows_per_file):
        pq.write_table(
            make_arrow_table(rows, SCHEMA), table_dir / f"part [{index}] 100%.parquet"
        )
    return Layout.of_table(spark, str(table_dir), **options)


def make_fixed_size_rows(start_id, count):
    return [(doc_id, "123456789") for doc_id in range(start_id, start_id + count)]


def assert_contiguous_slots(shard_slots):
    counts = Counter(shard for shard, _ in shard_slots)
    assert sorted(shard_slots) == [
        (shard, slot) for shard in sorted(counts) for slot in range(counts[shard])
    ]


@pytest.mark.parametrize("seed", range(30))
def test_min_cost_flow_matches_brute_force_optimum(seed):
    rng = np.random.default_rng(seed)
    supplies = rng.integers(3, size=3)
    costs = rng.integers(9, size=(3, 3))
    capacities = rng.multinomial(supplies.sum() + seed % 2, [1 / 3] * 3)
    flow = solve_min_cost_flow(supplies, capacities, costs)
    assert (flow >= 0).all()
    assert (flow.sum(1) == supplies).all() and (flow.sum(0) <= capacities).all()
    sources = np.repeat(range(3), supplies)
    assignments = (
        np.array(assignment, int)
        for assignment in product(range(3), repeat=len(sources))
    )
    feasible = (
        a for a in assignments if (np.bincount(a, minlength=3) <= capacities).all()
    )
    assert (flow * costs).sum() == min(
        costs[sources, assignment].sum() for assignment in feasible
    )


def test_sample_documents_are_resharded_evenly(spark, sample_dir):
    texts = [
        (doc_id, text.encode())
        for doc_id, text in read_sample_rows(sample_dir, "documents", "doc_id", "text")
    ]
    rows = collect_rows(queries.resharding(spark, sample_dir))
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes") for doc_id, text in texts
    ]
    assert sorted(row[:4] for row in rows) == sorted(expected)
    assert_contiguous_slots([row[4:6] for row in rows])
    shard_sizes = np.bincount([row[4] for row in rows], [row[1] for row in rows])
    assert len(shard_sizes) == 8
    assert np.abs(shard_sizes - shard_sizes.mean()).max() <= max(row[1] for row in rows)


def test_moves_only_excess_rows_and_rewrites_only_affected_files(
    spark, tmp_path, as_if_large
):
    rows_per_file = [
        make_fixed_size_rows(0, 15),
        make_fixed_size_rows(15, 25),
        make_fixed_size_rows(40, 10),
        make_fixed_size_rows(50, 10),
    ]
    old_layout = stored(spark, tmp_path / "old", *rows_per_file, max_shards=2)
    blocks = old_layout.plan([200, 250, 150])
    assert [block[1:] for block in blocks] == [
        (0, 50, 0, 0),
        (5, 50, 0, 1),
        (10, 150, 0, 2),
    ]

    new_layout = old_layout.rewrite(blocks, Folder(spark, str(tmp_path / "new")))
    assert new_layout.sizes() == {0: 200, 1: 250, 2: 150}
    assert set(old_layout.files) - set(new_layout.files) == {old_layout.files[1]}
    assert_same_rows(
        new_layout.read().select("doc_id", "text"), make_fixed_size_rows(0, 60)
    )
    assert_contiguous_slots(collect_rows(new_layout.read().select("shard", "slot")))
    assert new_layout.plan([200, 250, 150]) == []
    assert old_layout.read().count() == 60

    new_layout.save(Folder(spark, str(tmp_path / "new")), "layout.json")
    assert (
        Layout.load(spark, Folder(spark, str(tmp_path / "new")), "layout.json")
        == new_layout
    )


def test_plan_minimizes_cost_and_rejects_insufficient_capacity(spark, tmp_path):
    layout = stored(
        spark, tmp_path / "old", *(make_fixed_size_rows(10 * n, 2) for n in range(4))
    )
    blocks = layout.plan(
        [40, 40], cost=lambda source, target: 1 if source + target == 3 else 5
    )
    assert [(block.source, block.target) for block in blocks] == [(2, 1), (3, 0)]
    with pytest.raises(ValueError, match="do not fit"):
        layout.plan([40, 39])


def test_edge_case_rows(spark, tmp_path):
    rows = [
        (None, None, "a", "b", "c", "d"),
        (1, ""),
        (1, ""),
        (2, "é" * 100_000),
        (3, "x"),
    ]
    old_layout = stored(spark, tmp_path / "old", rows, [])
    new_layout = old_layout.rewrite(
        old_layout.plan(old_layout.even_capacities(8)),
        Folder(spark, str(tmp_path / "new")),
    )
    expected = [
        (None, None, "b", "c", "d"),
        *((*row, None, None, None) for row in rows[1:]),
    ]
    assert_same_rows(new_layout.read().drop("shard", "slot"), expected)
    assert_contiguous_slots(collect_rows(new_layout.read().select("shard", "slot")))


def test_empty_input(spark, tmp_path):
    layout = stored(spark, tmp_path / "old", [])
    assert (
        layout.rewrite(
            layout.plan(layout.even_capacities(8)), Folder(spark, str(tmp_path))
        )
        .read()
        .isEmpty()
    )
