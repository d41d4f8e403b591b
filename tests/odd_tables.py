"""Generate a full set of small input tables covering the edge cases their schemas allow.

All data is synthetic, including the deliberately corrupted text. Values are drawn from small
pools, so ties, duplicates and near-duplicates are common.
"""

import json
import random
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq

from quayside.sources.inputs import SCHEMAS
from quayside.sources.notices import WATCHED_BUCKET
from tests.building import HEADER, make_arrow_table, at, make_order_line

DAY = 86_400
NAMES = [
    "web/a.csv",
    "web/A.CSV",
    "partners/s1/b c+%20'.csv",
    "partners/_é[1]{a,b}.csv",
    "c.csv",
    "c.csv ",
    "c.csv\n",
    "d.csv.gz",
    "e.csv/",
    "x",
]
URIS = [f"gs://{WATCHED_BUCKET}/{name}" for name in NAMES]
VALUE_POOLS = [
    ["mug", "Mug", "", "NULL", "é\U0001f33f", "\uffee", None],
    [1, 0, -3, 2**62, None],
    [2.5, 0.0, -0.0, 1.005, -2.675, 300.0, 1e12, float("nan"), float("inf"), None],
    [date(2026, 5, 1), date(2026, 4, 30), date(1, 1, 1), date(1582, 10, 10), None],
    ["buyer@example.com", "", None],
    ["North", "north ", None],
]
MALFORMED_LINES = [
    ",mug,1,2.5,2026-05-01,,",
    ",mug,1.5,1.5d,2026-02-30,,",
    'ORD-1,"mug,1,2.5,2026-05-01,,',
    "ORD-1;mug;1;2.5;2026-05-01;;",
    "ORD-1,mug,1,2.5,2026-05-01,,,",
    " ",
    HEADER,
]
HEADERS = [
    HEADER,
    HEADER + "\r",
    "\ufeff" + HEADER.upper().replace(",", '", "'),
    ",".join(reversed(HEADER.split(","))),
    make_order_line("ORD-0"),
    "",
]
MALFORMED_PAYLOADS = [
    None,
    "",
    "ping",
    "null",
    "[{}]",
    "{} x",
    "{},{}",
    "{'type': 1}",
    '{"type": "',
]


def write_tables(output_dir: Path, seed: int | None) -> str:
    """Write all input tables to ``output_dir``. The tables are empty if ``seed`` is None."""
    tables = {} if seed is None else _generate_tables(random.Random(seed))
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(tables.get(name, []), name), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def _generate_tables(rng: random.Random) -> dict[str, list[tuple]]:
    target_orders = [
        (
            *_random_order(rng, 25),
            rng.choice([None, at(-DAY), at(-5)]),
            rng.choice([None, *URIS]),
        )
        for _ in range(60)
    ]
    lookups = [
        (rng.randrange(5), rng.choice([None, _random_order_id(rng, 60)]))
        for _ in range(60)
    ]
    tables = {
        "arrivals": _generate_arrivals(rng),
        "upload_lines": _generate_upload_lines(rng),
        "staged_orders": _generate_staged_orders(rng),
        "target_orders": _with_duplicates(rng, target_orders),
        "bucket_notices": _with_duplicates(rng, _generate_notices(rng)),
        "loader_logs": _with_duplicates(rng, _generate_logs(rng)),
        "order_lookups": lookups,
        "schema_fields": _build_schema_fields(),
        "events": _with_duplicates(rng, _generate_events(rng)),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _with_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    return rows + rng.sample(rows, len(rows) // 4)


def _random_order_id(rng: random.Random, num_ids: int) -> str:
    number = int(num_ids * rng.random() ** 2)
    return rng.choices(["ORD-{}", "ord-{}", " ORD-{} "], [12, 1, 1])[0].format(
        number + 1000
    )


def _random_order(rng: random.Random, num_ids: int) -> tuple:
    values = [
        rng.choice(pool) if rng.random() < 0.25 else pool[0] for pool in VALUE_POOLS
    ]
    return (_random_order_id(rng, num_ids), *values)


def _generate_staged_orders(rng: random.Random) -> list[tuple]:
    rows = []
    for load in range(-5, 75):
        orders = [_random_order(rng, 300) for _ in range(rng.randint(1, 5))]
        if rng.random() < 0.5:
            duplicate_id = f"ORD-{load + rng.randrange(4)}"
            orders += [
                (duplicate_id, *_random_order(rng, 1)[1:])
                for _ in range(rng.randint(2, 5))
            ]
            orders.append((f"ORD-{load + 4}", *_random_order(rng, 1)[1:]))
        load_metadata = (at((load + rng.randint(-9, 9)) * DAY / 5), rng.choice(URIS))
        for position, order in enumerate(orders):
            if rng.random() < 0.05:
                load_metadata = (at(rng.randrange(14) * DAY), rng.choice(URIS))
            rows.append((load * 10**11, position * 3, *order, *load_metadata))
    return rows


def _generate_arrivals(rng: random.Random) -> list[tuple]:
    rows = []
    for seq in range(-3, 90):
        upload_seconds = rng.randrange(28) * DAY / 2
        name = rng.choice([*NAMES, *(f"tills/{n}.csv" for n in range(40))])
        object_metadata = (rng.choice([None, "text/csv"]), rng.choice([None, 0, 2**40]))
        timestamps = (
            at(upload_seconds),
            at(upload_seconds + rng.choice([0, 20, 20.000001, DAY])),
        )
        bucket = rng.choices([WATCHED_BUCKET, "other"], [9, 1])[0]
        rows.append(
            (seq * 7, rng.randrange(75), bucket, name, *object_metadata, *timestamps)
        )
    return rows


def _generate_upload_lines(rng: random.Random) -> list[tuple]:
    rows, previous_uploads = [], [[]]
    for upload_id in range(3, 80):
        lines = list(rng.choice(previous_uploads)) if rng.random() < 0.4 else []
        if lines and rng.random() < 0.3:
            rng.shuffle(lines)
        for _ in range(rng.randint(0, 1) if lines else rng.randint(0, 7)):
            product = rng.choice(["mug", '"a, ""b"""', '""', "", 'x"y'])
            lines.append(
                make_order_line(
                    _random_order_id(rng, 300),
                    product,
                    rng.choice(["0001-01-01", '""']),
                )
            )
        if rng.random() < 0.2:
            lines += [make_order_line(f"ORD-{rng.randrange(8)}")] * 2
        if upload_id % 6 == 0:
            lines += [
                MALFORMED_LINES[upload_id % len(MALFORMED_LINES)],
                rng.choice(MALFORMED_LINES),
            ]
        previous_uploads.append(lines)
        if rng.random() < 0.9:
            rows.append((upload_id, 1, rng.choice(HEADERS)))
        line_numbers = sorted(rng.sample(range(2, 99), len(lines) + 1))
        for line_number, text in zip(line_numbers, ["", *lines]):
            rows.append((upload_id, line_number, text + rng.choice(["", "\r"])))
    return rows


def _random_timestamp(rng: random.Random):
    return at(
        rng.randrange(3) * DAY + rng.randrange(-6, 6) * 20 + rng.choice([0, 0, 1e-6])
    )


def _generate_notices(rng: random.Random) -> list[tuple]:
    def maybe_replace(value: object, *alternatives: object) -> object:
        return rng.choice(alternatives) if rng.random() < 0.15 else value

    rows = []
    for notice_id in range(200):
        data = {
            "bucket": maybe_replace(WATCHED_BUCKET, "other", None),
            "name": maybe_replace(rng.choice(NAMES), None),
            "contentType": maybe_replace("text/csv", None),
            "size": rng.choice([7, "007", "-1", 1.5, "9" * 19, "", None]),
            "metadata": {"name": "decoy.csv"},
        }
        event_time = maybe_replace(
            "2026-05-01T10:00:00.25-03:30", "2026-05-01", "2026-05-01T10:00:00", None
        )
        event_type = maybe_replace("object.finalized", "object.deleted", None)
        payload = json.dumps(
            {
                "data": maybe_replace(data, "text", [data]),
                "time": event_time,
                "type": event_type,
            }
        )
        rows.append(
            (
                notice_id,
                _random_timestamp(rng),
                maybe_replace(f" {payload}\n", *MALFORMED_PAYLOADS),
            )
        )
    return rows


def _generate_logs(rng: random.Random) -> list[tuple]:
    rows = []
    for entry_id in range(500):
        uri, staging_table = rng.choice(URIS), f"stage_{rng.randrange(15)}"
        messages = [
            *(f"{verb} {uri}" for verb in ("received", "merged", "Merged")),
            *(
                f"{verb} {staging_table}"
                for verb in ("staging into", "dropped", "could not drop")
            ),
            f"staged {rng.randrange(900):04} rows",
            rng.choice(
                [
                    f"staged {10**12} rows",
                    "staged 5 rows\n",
                    "received ",
                    "merged",
                    None,
                ]
            ),
            rng.choice(
                ["merge failed: x", "load failed:\n y", "timed out", "skipped: z"]
            ),
        ]
        run_id = rng.choice([None, *range(90)])
        rows.append(
            (
                entry_id,
                _random_timestamp(rng),
                run_id,
                rng.choice([None, "INFO"]),
                rng.choice(messages),
            )
        )
    return rows


def _generate_events(rng: random.Random) -> list[tuple]:
    timestamps = [None, *(at(hours * 3600).replace(tzinfo=None) for hours in range(4))]
    key_pools = [[None, 1, 2, 3], [None, "a", "A"]]
    pools = [[1, 2], timestamps, *key_pools, [None, 1.0, float("nan")], [None, "{}"]]
    return [tuple(rng.choice(pool) for pool in pools) for _ in range(300)]


def _build_schema_fields() -> list[tuple]:
    return [
        (
            "select",
            9,
            "from",
            "DATE",
            "REQUIRED",
            'it\'s \\n "quoted" ${env:HOME} :c0 é',
        ),
        ("select", -1, "1st", "TIMESTAMP", None, ""),
        ("_9", 1, "_x", "FLOAT", "NULLABLE", None),
        ("Upper", 1, "a", "STRING", None, None),
        ("newline", 1, "a\n", "STRING", None, None),
        ("bad_type", 1, "a", "string", None, None),
        ("bad_mode", 1, "a", "STRING", "REPEATED", None),
        ("twice", 1, "a", "STRING", None, None),
        ("twice", 2, "a", "INTEGER", None, None),
    ]
