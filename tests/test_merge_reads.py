"""A merge minimizes scans of the target table and source files, regardless of their contents."""

from collections.abc import Callable

import pytest
from quayside.operators.backlog import StoredBacklog
from quayside.operators.places import with_row_positions
from quayside.storage import checkpoints
from tests.building import at, make_df
from tests.comparing import assert_same_rows

STORED_ROWS = 5000


@pytest.fixture(params=["broadcast", "too many to broadcast"])
def any_number_of_keys(request, monkeypatch):
    if request.param != "broadcast":
        monkeypatch.setattr(checkpoints, "BROADCAST_LIMIT_BYTES", -1)


def count_rows_read(spark, action: Callable[[], object]) -> int:
    """Run an action and return the number of rows its stages read from files."""
    context = spark.sparkContext._jsc.sc()
    first_stage_id = context.dagScheduler().nextStageId()
    action()
    stage_ids = range(first_stage_id, context.dagScheduler().nextStageId())
    context.listenerBus().waitUntilEmpty()
    return sum(
        context.statusStore().lastStageAttempt(n).inputRecords() for n in stage_ids
    )


def round_trip_parquet(spark, rows, schema, path):
    make_df(spark, rows, schema).write.parquet(str(path))
    return with_row_positions(spark.read.parquet(str(path)))


def test_matches_null_and_duplicate_keys_across_partitions(
    spark, tmp_path, any_number_of_keys
):
    untouched_rows = [("c", "old", "p3"), *((str(n), "old", "p4") for n in range(20))]
    target_rows = [
        (None, "old", "p1"),
        (None, None, "p2"),
        ("", "old", "p2"),
        ("b", None, "p2"),
    ]
    source_rows = [
        (1, None, "new"),
        (1, "", None),
        (2, "c", "x"),
        (2, "c", "x"),
        *[(3, None, "y")] * 2,
    ]
    target_df = round_trip_parquet(
        spark,
        target_rows + untouched_rows,
        "id string, text string, part string",
        tmp_path / "t",
    )
    loads_df = round_trip_parquet(
        spark, source_rows, "seq bigint, id string, text string", tmp_path / "l"
    )

    backlog = StoredBacklog(target_df, loads_df, ["id"], "seq", "part")

    assert backlog.touched_parts == ["p1", "p2"]
    assert_same_rows(backlog.rejected_loads(), [(2,), (3,)])
    assert_same_rows(backlog.conflicts(), [(2, "c"), (3, None)])
    upserted_df, retained_df = backlog.merged_parts()
    assert_same_rows(upserted_df, [(None, "new"), (None, "new"), ("", None)])
    assert_same_rows(retained_df, [("b", None)])


@pytest.mark.parametrize(
    "limit, scans",
    [
        (None, 1),
        ("quayside.storage.checkpoints.BROADCAST_LIMIT_BYTES", 2),
        ("quayside.operators.backlog.MAX_COPIES_PER_TASK", 2),
    ],
)
def test_selects_latest_rows_in_one_scan_unless_shuffle_is_needed(
    spark, tmp_path, monkeypatch, limit, scans
):
    if limit:
        monkeypatch.setattr(limit, 1)
    target_rows = [("a", "old", "p"), ("a", "old", "p"), ("b", "old", "p")]
    superseded_rows = [(1, "a", "early"), (1, "b", "early"), (None, "b", "no turn")]
    latest_rows = [
        (2, "a", None),
        (2, "b", "x"),
        (2, None, "x"),
        (2, None, "y"),
        (None, "", "z"),
    ]
    rejected_rows = [(3, "a", "late"), (3, "a", "late"), (3, "c", "late")]
    source_rows = superseded_rows + latest_rows + rejected_rows
    target_df = round_trip_parquet(
        spark, target_rows, "id string, text string, part string", tmp_path / "t"
    )
    loads_df = round_trip_parquet(
        spark, source_rows, "seq bigint, id string, text string", tmp_path / "l"
    )

    upserted_df, _ = StoredBacklog(
        target_df, loads_df, ["id"], "seq", "part"
    ).merged_parts()

    assert_same_rows(upserted_df, [("a", None), *(row[1:] for row in latest_rows)])
    assert count_rows_read(
        spark, lambda: upserted_df.write.parquet(str(tmp_path / "w"))
    ) == scans * len(source_rows)
