"""Tests for WARC derivatives. All records, including the corrupt ones, are synthetic."""

import base64
import gzip
import hashlib
import json
import zlib
from functools import partial

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quayside.llm import warc_records
from quayside.llm.html_pages import decode_page, parse_page
from quayside.llm.warc import (
    build_derivatives,
    derive,
    read_archives,
    write_derivatives,
)
from quayside.llm.warc_records import parse_record
from tests.building import make_df
from tests.comparing import assert_same_rows, plan_of
from tests.llm.texts import with_conflicting_columns

PAGE = (
    '<!DOCTYPE html><head><meta name="robots" content=none><TITLE>Tea &amp; cake</TITLE>'
    '<script>let tag = "</p>";</script><style>p {}</style></head><!-- <p>hidden -->'
    "<p>Café   <b>au</b>\nlait, 1 < 2<br><a title='a > b' href=\"/menu?a=1&amp;b=2\">Menu</a>"
).encode()
TEXT = "Tea & cake\nCafé au lait, 1 < 2\nMenu"
ENCODERS = {
    "gzip": ("gzip", gzip.compress),
    "two_members": (
        "gzip",
        lambda page: gzip.compress(page[:90]) + gzip.compress(page[90:]),
    ),
    "trailing_line": ("gzip", lambda page: gzip.compress(page) + b"\r\n"),
    "twice": ("deflate, GZIP", lambda page: gzip.compress(zlib.compress(page))),
    "zlib": ("deflate", zlib.compress),
    "bare": ("deflate", partial(zlib.compress, wbits=-zlib.MAX_WBITS)),
    "brotli": ("br", partial(pa.compress, codec="brotli", asbytes=True)),
    "zstd": ("zstd", partial(pa.compress, codec="zstd", asbytes=True)),
}


def sha1(content):
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def make_response_record(
    body=PAGE, http="Content-Type: text/html", number=1, **header_overrides
):
    block = f"HTTP/1.1 200 OK\r\n{http}\r\n\r\n".encode() + body
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<urn:test:{number}>",
        "WARC-Date": "2026-05-01T00:00:00Z",
        "WARC-Target-URI": "https://example.com/é",
        "WARC-Block-Digest": sha1(block),
        "WARC-Payload-Digest": "sha256:" + hashlib.sha256(body).hexdigest(),
        "Content-Length": len(block),
    } | {name.replace("_", "-"): value for name, value in header_overrides.items()}
    header_lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value
    )
    return f"WARC/1.0\r\n{header_lines}\r\n".encode() + block + b"\r\n\r\n"


def test_derivatives_reference_source_and_each_other():
    raw = make_response_record(
        http="Content-Type: text/html\r\nSet-Cookie: a\r\nSet-Cookie: b,\r\n c"
    )
    source = parse_record(raw)
    metadata, conversion = (
        parse_record(derivative.record) for derivative in derive(raw)
    )
    for record in (metadata, conversion):
        headers = dict(record.headers)
        assert headers["WARC-Refers-To"] == "<urn:test:1>"
        assert headers["WARC-Block-Digest"] == sha1(record.body)
        for name in (
            "Target-URI",
            "Date",
            "Source-Block-Digest",
            "Source-Payload-Digest",
        ):
            source_header = f"WARC-{name.removeprefix('Source-')}"
            assert headers[f"WARC-{name}"] == dict(source.headers)[source_header]
    assert (
        metadata.by_name()["warc-concurrent-to"]
        == conversion.by_name()["warc-record-id"]
    )
    assert conversion.body.decode() == TEXT

    envelope = json.loads(metadata.body)["Envelope"]
    assert envelope["WARC-Header-Metadata"] == dict(source.headers)
    http = envelope["Payload-Metadata"]["HTTP-Response-Metadata"]
    assert http["Headers"] == {"Content-Type": "text/html", "Set-Cookie": ["a", "b, c"]}
    assert http["HTML-Metadata"] == {
        "Head": {
            "Title": "Tea & cake",
            "Metas": [{"name": "robots", "content": "none"}],
        },
        "Links": [{"path": "A@/href", "url": "/menu?a=1&b=2", "text": "Menu"}],
    }


@pytest.mark.parametrize(
    "body, http",
    [
        (gzip.compress(PAGE), "Content-Encoding: gzip"),
        (
            b"5\r\n%b\r\n%x\r\n%b\r\n0\r\n\r\n" % (PAGE[:5], len(PAGE) - 5, PAGE[5:]),
            "Transfer-Encoding: chunked",
        ),
        (
            PAGE.decode().encode("latin-1"),
            "Content-Type: text/html; charset=ISO-8859-1",
        ),
        (PAGE, "Content-Type: text/html; charset=unheard-of"),
        (TEXT.encode(), "Content-Type: text/plain"),
    ],
    ids=["gzip", "chunked", "latin", "unknown_charset", "plain"],
)
def test_bodies_are_decoded(body, http):
    assert (
        parse_record(derive(make_response_record(body, http))[1].record).body.decode()
        == TEXT
    )


@pytest.mark.parametrize("name, compress", ENCODERS.values(), ids=ENCODERS)
def test_decompresses_full_body_or_reports_fault(name, compress, monkeypatch):
    http = f"Content-Encoding: {name}"
    page = PAGE * 500
    assert derive(make_response_record(compress(page), http))[1].block_digest == sha1(
        "\n".join([TEXT] * 500).encode()
    )
    assert [
        derivative.fault for derivative in derive(make_response_record(b"", http))
    ] == [None, None]
    assert (
        derive(make_response_record(compress(page)[:-9], http))[0].fault
        == "corrupt_encoding"
    )
    monkeypatch.setattr(warc_records, "MAX_INFLATED_BYTES", len(page) - 1)
    assert derive(make_response_record(compress(page), http))[0].fault == "too_large"


@pytest.mark.parametrize(
    "text, written_in, content_type",
    [
        ("“5 €”", "cp1252", "text/html; charset=latin1"),
        ("Café", "utf-8-sig", "text/html; charset=latin1"),
        ("Café", "utf-16", "text/html"),
        ("<meta charset=utf-16>Café", "utf-8", "text/html"),
        ("<meta charset=gb2312>喆", "gbk", "text/html"),
        ("Café", "utf-8", "text/html; charset=base64"),
    ],
)
def test_charset_detection_matches_browsers(text, written_in, content_type):
    assert decode_page(text.encode(written_in), content_type) == text


def test_keeps_text_of_tags_prefixed_with_script_or_style():
    page = parse_page("<style-guide>One</style-guide> <script-box>two</script-box>")
    assert page.text == "One two"


def test_edge_case_records(spark):
    valid_outputs = [("metadata", None), ("conversion", None)]
    cases = [
        (None, [(None, "malformed_record")]),
        (make_response_record()[:-30], [(None, "truncated_record")]),
        (make_response_record(WARC_Record_ID=None), [(None, "missing_record_id")]),
        (make_response_record(WARC_Type="request"), []),
        (
            make_response_record(WARC_Block_Digest=sha1(b"")),
            [("metadata", "block_digest_mismatch")],
        ),
        (
            make_response_record(WARC_Payload_Digest=sha1(b"")),
            [("metadata", "payload_digest_mismatch")],
        ),
        (
            make_response_record(http="Content-Encoding: gzip"),
            [("metadata", "corrupt_encoding")],
        ),
        (
            make_response_record(b"\x89PNG", "Content-Type: image/png"),
            [("metadata", None)],
        ),
        (make_response_record(b"", WARC_Target_URI=None), valid_outputs),
        (make_response_record(PAGE * 5_000), valid_outputs),
        (make_response_record(), valid_outputs),
        (make_response_record(), valid_outputs),
    ]
    rows = [(n or None, record) for n, (record, _) in enumerate(cases)]
    crawl_df = with_conflicting_columns(
        make_df(spark, rows, "n long, record binary"), "fault", "warc_type"
    )
    derivatives_df = build_derivatives(crawl_df, id_column="n")
    assert "Exchange" not in plan_of(derivatives_df)
    expected = [
        (n or None, *row) for n, (_, outputs) in enumerate(cases) for row in outputs
    ]
    assert_same_rows(derivatives_df.select("n", "warc_type", "fault"), expected)
    assert build_derivatives(crawl_df.limit(0)).isEmpty()


def test_archive_round_trip(spark, tmp_path):
    records = [make_response_record(number=n) for n in range(4)]
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.warc.gz").write_bytes(b"".join(map(gzip.compress, records[:3])))
    (tmp_path / "in/b.warc").write_bytes(records[3] + records[0][:-40])
    derivatives_df = build_derivatives(read_archives(spark, str(tmp_path / "in")))
    assert_same_rows(
        derivatives_df.groupBy("fault").count(), [(None, 8), ("truncated_record", 1)]
    )

    write_derivatives(derivatives_df, str(tmp_path / "out"))
    expected = [
        (derivative.record,) for record in records for derivative in derive(record)
    ]
    assert_same_rows(
        read_archives(spark, str(tmp_path / "out")).select("record"), expected
    )


@pytest.mark.parametrize(
    "piece", ["<a ", "<a b='", "<!--", "<script>", "<", "&#1", "<a =  "]
)
def test_repeated_malformed_markup_parses_in_linear_time(piece):
    assert parse_page("<p>Start</p>" + piece * 100_000).text.startswith("Start")


@settings(deadline=None)
@given(st.integers(0, len(make_response_record())), st.binary(max_size=8))
def test_corrupted_record_does_not_raise(offset, corrupt_bytes):
    raw = make_response_record(WARC_Block_Digest=None, WARC_Payload_Digest=None)
    for derivative in derive(
        raw[:offset] + corrupt_bytes + raw[offset + len(corrupt_bytes) :]
    ):
        assert derivative.fault or parse_record(derivative.record)
