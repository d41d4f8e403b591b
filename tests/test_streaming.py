"""Streaming tests covering crashes, duplicates and late events, using synthetic input."""

import json
import time
from pathlib import Path

import pytest
from quayside.operators.audit import summarize_by_file
from quayside.sources.inputs import SCHEMAS
from quayside.sources.notices import WATCHED_BUCKET, decode_notices, finished_uploads
from quayside.storage.folders import OwnedFolder, get_shared_folder
from tests.building import at, make_df
from tests.comparing import assert_same_rows


def make_batch_dfs(spark, table, *batches):
    return [make_df(spark, batch, table) for batch in batches]


def replay_batches(start_query, *inputs):
    """Append the inputs one batch at a time, restarting the streaming query for each batch."""
    spark = inputs[0][0].sparkSession
    paths = [OwnedFolder(get_shared_folder(spark), "feed").path for _ in inputs]
    for batch_dfs in zip(*inputs, strict=True):
        streams = []
        for df, path in zip(batch_dfs, paths):
            df.write.parquet(path, "append")
            streams.append(spark.readStream.schema(df.schema).parquet(path))
        start_query(*streams).awaitTermination()


def read_parquet_stream(spark, path, table):
    return spark.readStream.schema(SCHEMAS[table]).parquet(str(path))


def make_notice(notice_id, object_name, event_time=None):
    data = {"bucket": WATCHED_BUCKET, "name": object_name}
    return (
        notice_id,
        at(0),
        json.dumps({"type": "object.finalized", "time": event_time, "data": data}),
    )


def test_notification_timestamp_requires_time_zone(spark):
    expected_times = {
        "2026-05-01T00:00:01.5Z": at(1.5),
        "2026-05-01T05:30:00,25+0530": at(0.25),
        "2026-04-30T23:00-01": at(0),
        "2026-05-01T00:00:00": None,
        "2026-02-30T00:00:00Z": None,
        "yesterday": None,
    }
    notices_df = make_df(
        spark,
        [
            make_notice(n, "a", event_time)
            for n, event_time in enumerate(expected_times)
        ],
        "bucket_notices",
    )
    decoded_df = finished_uploads(notices_df).select("notice_id", "uploaded_at")
    assert_same_rows(decoded_df, enumerate(expected_times.values()))


def test_payload_cannot_spoof_end_marker(spark):
    valid_payload = make_notice(1, "a.csv")[2]
    suffixes = ["", ',{"payload_end":1}] junk', ',{"payload_end":"here"}', " junk"]
    notices_df = make_df(
        spark,
        [(n, at(0), valid_payload + suffix) for n, suffix in enumerate(suffixes)],
        "bucket_notices",
    )
    decoded_df = decode_notices(notices_df).select("notice_id", "verdict")
    assert_same_rows(
        decoded_df, enumerate(["csv", "unreadable", "unreadable", "unreadable"])
    )
