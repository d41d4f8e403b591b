"""End-to-end loader tests using a few synthetic files."""

import json
from datetime import date
from itertools import permutations

import pyarrow.parquet as pq
import pytest
from quayside.operators.waves import assign_waves
from quayside.plans.loading import INGEST_UPLOADS_SQL, concurrent_ingest
from quayside.sources.inputs import read_input
from tests.building import make_arrow_table, at
from tests.comparing import collect_rows, run_sql
from tests.odd_tables import write_tables


def read_products(loader):
    return loader.read().select("order_id", "product_name")


def read_log_rows(loader, *columns):
    return collect_rows(loader.read_log().orderBy("arrival_seq").select(*columns))


def test_concurrent_ingest_is_serializable(spark, tmp_path):
    data_dir = write_tables(tmp_path, 2)
    arrivals = collect_rows(
        assign_waves(read_input(spark, data_dir, "arrivals"), "arrival_seq")
    )
    actual = concurrent_ingest(spark, data_dir).toArrow()

    def replay_serially(batch_order):
        sorted_arrivals = sorted(
            arrivals, key=lambda row: (batch_order[row[-1]], row[0])
        )
        renumbered = [(seq, *row[1:-1]) for seq, row in enumerate(sorted_arrivals)]
        pq.write_table(
            make_arrow_table(renumbered, "arrivals"), tmp_path / "arrivals.parquet"
        )
        return sorted(
            map(
                repr,
                collect_rows(run_sql(data_dir, INGEST_UPLOADS_SQL).cast(actual.schema)),
            )
        )

    assert sorted(map(repr, collect_rows(actual))) in map(
        replay_serially, permutations(range(3))
    )
