"""Tests for strict CSV line parsing. All input, valid or malformed, is synthetic."""

from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.types import StructType

from quayside.feed import ORDERS, Feed
from quayside.sources.csv_lines import parse_data_lines, parse_lines
from tests.building import at, make_df
from tests.comparing import collect_rows

TEXT_FEED_SCHEMA = "a string not null, b string, c string"


def parse_texts(spark, texts, feed=ORDERS):
    lines_df = make_df(
        spark, [(1, n, text) for n, text in enumerate(texts)], "upload_lines"
    )
    return parse_lines(lines_df, feed).orderBy("line_no").toArrow().to_pylist()


@pytest.mark.parametrize(
    ("column", "valid", "invalid"),
    [
        (
            "order_id",
            {'""': "", " ": " ", "NULL": "NULL", '"a,""b"""': 'a,"b"', 'a"b': 'a"b'},
            [""],
        ),
        (
            "quantity",
            {
                "": None,
                '""': None,
                '"+007"': 7,
                str(-(2**63)): -(2**63),
                "0" * 30 + "1": 1,
            },
            ["1.5", "1.0", "1e3", " 1", "1 ", "1\n", "-", "١", str(2**63)],
        ),
        (
            "unit_price",
            {
                "": None,
                ".5": 0.5,
                "5.": 5.0,
                "-1.5E+2": -150.0,
                "1e-999": 0.0,
                "5.e1": 50.0,
            },
            [
                "1.5d",
                "1f",
                "NaN",
                "Infinity",
                "1e999",
                ".",
                "e5",
                "0x10",
                '"1,5"',
                " 1",
            ],
        ),
        (
            "order_date",
            {'""': None, "0001-01-01": date(1, 1, 1), "2024-02-29": date(2024, 2, 29)},
            [
                "2020",
                "2020-01",
                "2020-1-5",
                "2023-02-29",
                "0000-01-01",
                "2020-01-05 00:00",
            ],
        ),
    ],
)
def test_parses_valid_values_and_flags_invalid_values(spark, column, valid, invalid):
    def make_line(field):
        return ",".join(
            {"order_id": "id", column: field}.get(name, "") for name in ORDERS.columns
        )

    rows = parse_texts(spark, [make_line(field) for field in (*valid, *invalid)])
    assert [row["faults"] for row in rows] == [[]] * len(valid) + [[column]] * len(
        invalid
    )
    assert [row[column] for row in rows[: len(valid)]] == list(valid.values())


def test_malformed_line_reports_only_shape_error(spark):
    texts = [
        ",,x,,,",
        ",,x,,,,,",
        'a,,,,,,"open',
        'a,"b"c,,,,,',
        'a,"b" ,,,,,',
        'a,""",,,,,',
        " ",
    ]
    assert [row["faults"] for row in parse_texts(spark, texts)] == [["shape"]] * len(
        texts
    )


def test_errors_are_listed_in_column_order(spark):
    [row] = parse_texts(spark, [",,x,x,x,,"])
    assert row["faults"] == ["order_id", "quantity", "unit_price", "order_date"]


def test_large_quoted_field_is_not_truncated(spark):
    product = 'a",' * 200_000
    [row] = parse_texts(spark, ['id,"{}",,,,,'.format(product.replace('"', '""'))])
    assert row["product_name"] == product


def test_header_empty_lines_and_one_carriage_return_are_dropped(spark):
    texts = ["first,,,,,,", "", "\r", "a,,,,,,x\r", "b,,,,,,x\r\r"]
    lines_df = make_df(
        spark, [(1, n, text) for n, text in enumerate(texts, start=1)], "upload_lines"
    )
    assert collect_rows(parse_data_lines(lines_df).select("order_id", "region")) == [
        ("a", "x"),
        ("b", "x\r"),
    ]


def test_custom_feed_supports_timestamp_columns(spark):
    feed = Feed(StructType.fromDDL("id bigint not null, seen timestamp"), ["id"])
    rows = parse_texts(
        spark, ["1,2026-05-01T02:00+02", "2,2026-05-01 00:00:00", '"",'], feed
    )
    assert [row["seen"] for row in rows] == [at(0), None, None]
    assert [row["faults"] for row in rows] == [[], ["seen"], ["id"]]


def test_feed_rejects_nullable_key(spark):
    with pytest.raises(ValueError, match="required"):
        Feed(StructType.fromDDL(TEXT_FEED_SCHEMA), ["b"])


def scan_fields(text):
    """Split a line into fields character by character, returning None if its quoting is malformed."""
    fields, state = [None], "start"
    for char in text:
        if char == "," and state != "quoted":
            fields.append(None)
            state = "start"
        elif char == '"' and state != "plain":
            fields[-1] = (fields[-1] or "") + ('"' if state == "closed" else "")
            state = "closed" if state == "quoted" else "quoted"
        elif state == "closed":
            return None
        else:
            fields[-1] = (fields[-1] or "") + char
            state = "plain" if state == "start" else state
    return None if state == "quoted" else fields


CSV_TOKENS = st.sampled_from(['"', '""', ",", "a", " ", "\\", "é"])
FIELD_TEXTS = st.lists(CSV_TOKENS, max_size=4).map("".join)
LINES = st.lists(
    FIELD_TEXTS | FIELD_TEXTS.map('"{}"'.format), min_size=2, max_size=3
).map(",".join)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(texts=st.lists(LINES, min_size=40, max_size=60))
def test_field_splitting_matches_reference_parser(spark, texts):
    rows = parse_texts(spark, texts, Feed(StructType.fromDDL(TEXT_FEED_SCHEMA), ["a"]))
    for text, row in zip(texts, rows):
        fields = scan_fields(text)
        if fields is None or len(fields) != 3:
            assert row["faults"] == ["shape"], text
        else:
            assert [row["a"], row["b"], row["c"]] == fields, text
            assert row["faults"] == (["a"] if fields[0] is None else []), text
