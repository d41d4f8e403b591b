"""A merge shuffles only the changed rows rather than the whole target table."""

import time
from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from quayside.operators import joins
from quayside.sources.inputs import SCHEMAS
from quayside.storage import checkpoints, drafts
from quayside.storage.checkpoints import materialize_with_stats
from quayside.streaming.loading import start_loading
from tests.building import HEADER, make_df, make_order_line, settings
from tests.comparing import assert_same_rows, collect_rows

STORED_ROWS = 4000
ROW_BYTES = 2048
# Twenty of these IDs already exist in the target, and twenty are new.
INCOMING_IDS = range(STORED_ROWS - 20, STORED_ROWS + 20)


@pytest.fixture(autouse=True)
def no_keys_are_broadcast(spark, monkeypatch):
    monkeypatch.setattr(checkpoints, "BROADCAST_LIMIT_BYTES", -1)
    monkeypatch.setattr(drafts, "MIN_ROWS_PER_FILE", 1, raising=False)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def wide_orders(spark):
    """Return synthetic orders with long, incompressible product names."""
    digests = ", ".join(
        f"sha2(concat(id, '/{n}'), 512)" for n in range(ROW_BYTES // 128)
    )
    orders_df = spark.range(STORED_ROWS).selectExpr(
        "string(id) AS order_id",
        f"concat({digests}) AS product_name",
        "'old' AS source_file",
    )
    return make_df(spark, [], "target_orders").unionByName(
        orders_df, allowMissingColumns=True
    )


def make_incoming_orders(spark):
    return make_df(
        spark, [(1, n, str(n), "mug") for n in INCOMING_IDS], "staged_orders"
    )


def as_stream(df, schema_name, path):
    df.write.parquet(str(path), "append")
    return df.sparkSession.readStream.schema(SCHEMAS[schema_name]).parquet(str(path))


def assert_merged(orders_df):
    expected = [(str(n), n in INCOMING_IDS) for n in range(INCOMING_IDS.stop)]
    assert_same_rows(orders_df.selectExpr("order_id", "product_name = 'mug'"), expected)


@contextmanager
def little_shuffled(spark) -> Iterator[None]:
    """Assert that the block shuffles some data, but under a quarter of the size of ``wide_orders``."""

    def get_shuffle_write_bytes():
        context = spark.sparkContext._jsc.sc()
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_shuffle_write_bytes()
    yield
    assert 0 < get_shuffle_write_bytes() - bytes_before < STORED_ROWS * ROW_BYTES / 4


@pytest.mark.parametrize(
    "blocks, key_type", [(1000, "bigint"), (2, "bigint"), (1000, "int")]
)
def test_split_by_candidate_keys_preserves_all_rows_and_matches(
    spark, monkeypatch, blocks, key_type
):
    monkeypatch.setattr(joins, "MAX_FILTER_BLOCKS", blocks)
    values = [(None,), (0,), *((n,) for n in range(2000))]
    lookup_keys = materialize_with_stats(
        make_df(spark, values[::10], f"key {key_type}")
    )
    candidates_df, unmatched_df = joins.split_by_candidate_keys(
        make_df(spark, values, "key bigint"), lookup_keys, ["key"]
    )
    assert set(values[::10]) <= set(collect_rows(candidates_df))
    assert_same_rows(candidates_df.union(unmatched_df), values)


def make_incoming_lines():
    return [make_order_line(str(n)) for n in INCOMING_IDS]


def load_as_stream(loader, arrivals_df, lines_df, path):
    start_loading(
        loader, as_stream(arrivals_df, "arrivals", path), lambda: lines_df
    ).awaitTermination()


def make_wide_lines(wide_orders):
    return [
        make_order_line(*row)
        for row in collect_rows(wide_orders.select("order_id", "product_name"))
    ]


@pytest.fixture
def corrected_folder(wide_orders, tmp_path, monkeypatch, no_keys_are_broadcast):
    """Write wide rows, then narrow updates for every key. File lists are broadcast; keys are not."""
    monkeypatch.setattr(checkpoints, "BROADCAST_LIMIT_BYTES", 1024)
    (tmp_path / "a.csv").write_text("\n".join([HEADER, *make_wide_lines(wide_orders)]))
    update_lines = [make_order_line(str(n)) for n in range(STORED_ROWS)]
    (tmp_path / "b.csv").write_text("\n".join([HEADER, *update_lines]))
    return str(tmp_path)


def get_stored_bytes(df):
    files_df = df.select("_metadata.file_path", "_metadata.file_size").distinct()
    return sum(size for _, size in collect_rows(files_df))
