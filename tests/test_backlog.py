"""Merging a backlog in one pass is equivalent to merging its loads sequentially."""

import random
from collections import Counter

import pytest

from quayside.operators import places
from quayside.operators.backlog import Backlog, StoredBacklog
from quayside.operators.timeline import build_audit_timeline
from tests.building import make_df
from tests.comparing import assert_same_rows, collect_rows

ROW_SCHEMA = "id string, loaded_at bigint, source_file string"


def merge_sequentially(table, loads):
    """Yield each load's sequence number, merge outcome and resulting table."""
    for load_seq, rows in sorted(loads.items()):
        target_counts, source_counts = Counter(row[0] for row in table), Counter(
            row[0] for row in rows
        )
        if any(
            count > 1 and key in target_counts for key, count in source_counts.items()
        ):
            yield load_seq, ("rejected", len(rows), 0, 0), table
            continue
        updates = {row[0]: row for row in rows if row[0] in target_counts}
        inserts = [row for row in rows if row[0] not in target_counts]
        table = [updates.get(row[0], row) for row in table] + inserts
        yield load_seq, (
            "merged",
            len(rows),
            len(inserts),
            sum(target_counts[k] for k in updates),
        ), table


def compute_audit_stats(table):
    load_times = [row[1] for row in table if row[1] is not None]
    files = {row[2] for row in table} - {None}
    return (
        len(table),
        len(files),
        min(load_times, default=None),
        max(load_times, default=None),
    )


def make_backlog(spark, table, loads):
    staged_rows = [(load_seq, *row) for load_seq, rows in loads.items() for row in rows]
    loads_df = make_df(spark, staged_rows, f"load_seq bigint, {ROW_SCHEMA}")
    return Backlog(make_df(spark, table, ROW_SCHEMA), loads_df, ["id"])


def assert_matches_sequential_merge(spark, table, loads):
    backlog = make_backlog(spark, table, loads)
    steps = list(merge_sequentially(table, loads))
    assert_same_rows(backlog.merged_table(), steps[-1][2])
    assert_same_rows(backlog.outcomes(), [(n, *outcome) for n, outcome, _ in steps])
    assert_same_rows(
        build_audit_timeline(backlog),
        [(n, *compute_audit_stats(snapshot)) for n, _, snapshot in steps],
    )


def generate_random_case(seed, keys):
    rng = random.Random(seed)

    def make_rows(count):
        audit_values = (rng.choice([None, *range(50)]), rng.choice([None, *"abcdefgh"]))
        return [(str(rng.randrange(keys)), *audit_values) for _ in range(count)]

    loads = {
        load_seq: make_rows(rng.randint(1, 3)) + make_rows(1)
        for load_seq in rng.sample(range(-99, 99), 37)
    }
    for load_seq in rng.sample(sorted(loads), 20):
        loads[load_seq] += [
            (loads[load_seq][0][0], *make_rows(1)[0][1:])
        ] * rng.randint(1, 4)
    return make_rows(4) + make_rows(2), loads


def make_dependent_loads(length):
    """Build a chain of loads, each duplicating a key that only the previous load could have inserted."""
    return {
        n: [(f"k{n}", n, "f"), (f"k{n}", n, "f"), (f"k{n + 1}", n, "f")]
        for n in range(length)
    }


@pytest.mark.parametrize("keys", [6, 30, 90])
def test_random_backlog_matches_sequential_merge(spark, keys):
    assert_matches_sequential_merge(spark, *generate_random_case(seed=keys, keys=keys))


def test_random_backlog_matches_sequential_merge_on_large_data_paths(
    spark, as_if_large
):
    assert_matches_sequential_merge(spark, *generate_random_case(seed=1, keys=40))


def test_long_dependency_chain_rejects_every_other_load(spark):
    rejected_df = make_backlog(spark, [], make_dependent_loads(5000)).rejected_loads()
    assert_same_rows(rejected_df, [(n,) for n in range(1, 5000, 2)])


def test_rejections_when_chain_and_loads_exceed_single_task_limit(spark, as_if_large):
    duplicated_rows = [(f"big{n}", 0, "f") for n in range(30)] * 2
    loads = {
        -2: duplicated_rows,
        -1: [*duplicated_rows, ("k1", 0, "f")],
        **make_dependent_loads(24),
    }
    rejected_df = make_backlog(spark, [("k0", 0, "f")], loads).rejected_loads()
    assert_same_rows(rejected_df, [(-1,), *((n,) for n in range(0, 24, 2))])


def test_conflicts_include_only_duplicate_keys_already_in_target(spark):
    loads = {1: [("old", 1, "f"), ("new", 1, "f")] * 2, 2: [("new", 2, "f")] * 2}
    assert_same_rows(
        make_backlog(spark, [("old", 0, "f")], loads).conflicts(), [(1, "old")]
    )


def test_updates_duplicate_keys_across_partitions(spark):
    target_rows = [
        ("a", 0, "f", "p1"),
        ("a", 0, "f", "p2"),
        ("b", 0, "f", "p2"),
        ("c", 0, "f", "p3"),
    ]
    target_df = make_df(spark, target_rows, f"{ROW_SCHEMA}, part string")
    loads_df = make_df(spark, [(1, "a", 1, "g")], f"load_seq bigint, {ROW_SCHEMA}")
    backlog = Backlog(target_df, loads_df, ["id"], part="part")
    assert backlog.touched_parts == ["p1", "p2"]
    assert_same_rows(
        backlog.merged_table(), [("a", 1, "g"), ("a", 1, "g"), ("b", 0, "f")]
    )


def round_trip_parquet(df, path):
    df.repartition(3).write.parquet(str(path))
    return places.with_row_positions(df.sparkSession.read.parquet(str(path)))


def assert_file_backed_backlog_matches(spark, base_dir, table, loads):
    reference = make_backlog(spark, table, loads)
    target_df = round_trip_parquet(
        reference.target.selectExpr("*", "id AS part"), base_dir / "table"
    )
    loads_df = round_trip_parquet(reference.loads, base_dir / "loads")
    backlog = StoredBacklog(target_df, loads_df, ["id"], "load_seq", "part")
    upserted_df, retained_df = backlog.merged_parts()
    untouched_df = target_df.filter(
        ~target_df["part"].isin(backlog.touched_parts)
    ).select(upserted_df.columns)
    assert_same_rows(
        upserted_df.union(retained_df).union(untouched_df),
        collect_rows(reference.merged_table()),
    )
    assert_same_rows(backlog.rejected_loads(), collect_rows(reference.rejected_loads()))
    assert_same_rows(backlog.inserts(), collect_rows(reference.inserts()))
    assert_same_rows(backlog.conflicts(), collect_rows(reference.conflicts()))


@pytest.mark.parametrize("keys", [6, 90])
def test_merge_by_row_position_matches_reference(spark, tmp_path, keys):
    table, loads = generate_random_case(seed=keys, keys=keys)
    table += [("twice", 0, "f"), ("twice", 1, "f"), ("once", 0, "f")]
    loads |= {
        100: [("twice", 2, "g"), ("once", 2, "g")],
        None: [("unnumbered", 3, "h")],
    }
    assert_file_backed_backlog_matches(spark, tmp_path, table, loads)


def test_merge_when_row_positions_exceed_broadcast_limit(
    spark, tmp_path, as_if_large, monkeypatch
):
    monkeypatch.setattr(places, "MAX_BROADCAST_BLOCKS", 0)
    assert_file_backed_backlog_matches(
        spark, tmp_path, *generate_random_case(seed=1, keys=40)
    )


def test_row_position_set_splits_across_bitmap_words_blocks_and_files(spark, tmp_path):
    df = round_trip_parquet(spark.range(30_000), tmp_path / "rows")
    matched_df, unmatched_df = places.RowPositionSet(
        df.filter("id % 7 = 0").select(*places.PLACE)
    ).split(df)
    assert_same_rows(matched_df.select("id"), [(n,) for n in range(0, 30_000, 7)])
    assert_same_rows(unmatched_df.select("id"), [(n,) for n in range(30_000) if n % 7])
