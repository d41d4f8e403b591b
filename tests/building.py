"""Helpers for building small test inputs and simulating edge conditions."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quayside.feed import ORDERS
from quayside.operators import backlog, components, rejections, running, similarity
from quayside.sources.inputs import SCHEMAS
from quayside.storage import buckets, checkpoints, drafts

START = datetime(2026, 5, 1, tzinfo=UTC)
HEADER = ",".join(ORDERS.columns)


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after ``START``."""
    return START + timedelta(seconds=seconds)


def make_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    """Build an Arrow table. ``schema`` is a DDL string or the name of an input table."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Build a DataFrame via ``make_arrow_table``. Short rows are padded with nulls."""
    return spark.createDataFrame(make_arrow_table(rows, schema))


def make_order_line(
    order_id: str, product: str = "mug", date: str = "2026-05-01"
) -> str:
    """Build a valid order CSV line with a fake email address."""
    return f"{order_id},{product},1,2.5,{date},buyer@example.com,North"


def make_uploads(
    spark: SparkSession, *files: tuple[str, Sequence[str]], first_seq: int = 1
) -> tuple[DataFrame, DataFrame]:
    """Build arrivals, one second apart, and upload lines from (file name, data lines) pairs."""
    arrivals, lines = [], []
    for seq, (name, data_lines) in enumerate(files, start=first_seq):
        arrivals.append((seq, seq, "bucket", name, None, None, at(seq), at(seq)))
        lines += [
            (seq, n, text) for n, text in enumerate([HEADER, *data_lines], start=1)
        ]
    return make_df(spark, arrivals, "arrivals"), make_df(spark, lines, "upload_lines")


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration."""
    original_values = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


@contextmanager
def large_data_paths(spark: SparkSession) -> Iterator[None]:
    """Lower all size thresholds so that groups are split and unbounded data is never broadcast."""
    with (
        pytest.MonkeyPatch.context() as patch,
        settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}),
    ):
        patch.setattr(checkpoints, "BROADCAST_LIMIT_BYTES", -1)
        patch.setattr(running, "SLICE_ROWS", 5)
        patch.setattr(rejections, "MAX_CLAIMS_PER_TASK", 20)
        patch.setattr(backlog, "MAX_COPIES_PER_TASK", 2)
        patch.setattr(components, "MAX_EDGES_PER_TASK", 4)
        patch.setattr(similarity, "COPIES_PER_BLOCK", 2)
        patch.setattr(drafts, "TASKS_PER_FOLDER", 1)
        patch.setattr(buckets, "MIN_BUCKETS", 2)
        patch.setattr(buckets, "ROWS_PER_BUCKET", 40)
        patch.setattr(buckets, "MAX_FOLDERS_PER_BUCKET", 2)
        yield


@contextmanager
def folder_reads(table: str) -> Iterator[set[str]]:
    """Record which folders of ``table`` are read by transactions inside the context."""
    folders_read = set()
    original_read = drafts.Transaction.read_with_folder

    def spy_read(txn, name, folders=None):
        if name == table:
            folders_read.update(txn.folders(name) if folders is None else folders)
        return original_read(txn, name, folders)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(drafts.Transaction, "read_with_folder", spy_read)
        yield folders_read
