"""Build metadata (WAT) and plain-text (WET) derivative records from a web crawl.

Each response produces a ``metadata`` record with all its WARC and HTTP headers and, for text
content, a ``conversion`` record. Both reference the response in ``WARC-Refers-To`` and inherit its
URI, date and digests. The metadata record references the conversion in ``WARC-Concurrent-To``.
Record IDs are derived from the response ID, so task retries produce identical bytes. No shuffle is
required.
"""

import gzip
import json
import uuid
import zlib
from collections.abc import Iterator
from io import BytesIO
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.pandas.types import from_arrow_schema

from quayside.llm import warc_records as records
from quayside.llm.frames import iter_rows
from quayside.llm.html_pages import Page, decode_page, parse_page
from quayside.llm.warc_records import InvalidRecordError, Message
from quayside.workers import distribute_package

BATCH_BYTES = 4 * 1024 * 1024
HTML_TYPES = ("text/html", "application/xhtml+xml")
# Maps each derivative header to the response record header it is copied from.
INHERITED_HEADERS = {
    "WARC-Target-URI": "warc-target-uri",
    "WARC-Date": "warc-date",
    "WARC-Refers-To": "warc-record-id",
    "WARC-Truncated": "warc-truncated",
    "WARC-Source-Block-Digest": "warc-block-digest",
    "WARC-Source-Payload-Digest": "warc-payload-digest",
}
_CONTENT_TYPES = {
    "metadata": "application/json",
    "conversion": "text/plain; charset=utf-8",
}
_to_json = json.JSONEncoder(ensure_ascii=False, separators=(",", ":")).encode


class Derivative(NamedTuple):
    """A serialized derivative record, its main headers and any error found in its source."""

    warc_type: str | None = None
    record_id: str | None = None
    refers_to: str | None = None
    target_uri: str | None = None
    block_digest: str | None = None
    source_payload_digest: str | None = None
    fault: str | None = None
    record: bytes | None = None


_DERIVATIVE_SCHEMA = pa.schema(
    (name, pa.binary() if name == "record" else pa.string())
    for name in Derivative._fields
)
_ARCHIVE_RECORD_SCHEMA = pa.schema(
    [("path", pa.string()), ("record_no", pa.int64()), ("record", pa.binary())]
)


def build_derivatives(
    crawl_df: DataFrame, record_column: str = "record", id_column: str | None = None
) -> DataFrame:
    """Convert raw WARC records to derivative rows with the columns of ``Derivative``.

    ``id_column`` is an optional integer column to pass through. Non-response records are skipped.
    A null or unparseable record produces one row with only ``fault`` set. A response with a digest
    mismatch or an undecodable body produces only its metadata record, with ``fault`` set.
    Duplicate records produce duplicate derivatives with identical IDs. Empty pages produce empty
    text, and long pages are not truncated. Other columns are ignored; empty input returns no rows.
    """
    distribute_package(crawl_df.sparkSession)
    passthrough_columns = [id_column] if id_column else []
    schema = pa.schema(
        [*((name, pa.int64()) for name in passthrough_columns), *_DERIVATIVE_SCHEMA]
    )

    def derive_batches(batches):
        rows = iter_rows(batches)
        return _to_arrow_batches(
            ((*ids, *derived) for *ids, record in rows for derived in derive(record)),
            schema,
        )

    id_exprs = (col(name).cast("long") for name in passthrough_columns)
    source_df = crawl_df.select(*id_exprs, col(record_column).cast("binary"))
    return source_df.mapInArrow(derive_batches, from_arrow_schema(schema))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files into rows of ``path``, ``record_no`` and raw ``record``.

    A task holds one file in memory as stored (Spark limits this to 2 GB) and extracts its records
    one at a time. For a truncated or corrupt file, the last row contains an unparseable record.
    """
    distribute_package(spark)

    def extract_records(batches):
        rows = (
            (file_path, record_no, record)
            for file_path, content in iter_rows(batches)
            for record_no, record in enumerate(_split_archive(content))
        )
        return _to_arrow_batches(rows, _ARCHIVE_RECORD_SCHEMA)

    files_df = spark.read.format("binaryFile").load(path).select("path", "content")
    return files_df.mapInArrow(
        extract_records, from_arrow_schema(_ARCHIVE_RECORD_SCHEMA)
    )


def write_derivatives(derivatives_df: DataFrame, path: str) -> None:
    """Write derivatives to a new folder as gzipped WARC files, partitioned by ``warc_type``."""
    records_df = derivatives_df.where(col("record").isNotNull())
    # Derived records are UTF-8. Strip the trailing line feed because the text writer adds it back.
    record_text = expr("CAST(substring(record, 1, length(record) - 1) AS string)")
    records_df.select("warc_type", record_text).write.partitionBy("warc_type").text(
        path, "gzip", "\n"
    )


def derive(record: bytes | None) -> list[Derivative]:
    """Build the derivatives of a single raw record. See ``build_derivatives`` for the rules."""
    try:
        source = records.parse_record(record or b"")
    except InvalidRecordError as error:
        return [Derivative(fault=str(error))]
    headers = source.by_name()
    if headers.get("warc-type", "").lower() != "response":
        return []
    if "warc-record-id" not in headers:
        return [
            Derivative(
                target_uri=headers.get("warc-target-uri"), fault="missing_record_id"
            )
        ]

    response = page = fault = None
    try:
        response = records.parse_response(source.body)
        if records.has_digest_mismatch(headers.get("warc-block-digest"), source.body):
            raise InvalidRecordError("block_digest_mismatch")
        page = _extract_page(response, headers.get("warc-payload-digest"))
    except InvalidRecordError as error:
        fault = str(error)
    conversions = (
        [_build_derivative("conversion", headers, page.text, [], None)] if page else []
    )
    concurrent_headers = [
        ("WARC-Concurrent-To", conversion.record_id) for conversion in conversions
    ]
    envelope = _to_json({"Envelope": _build_envelope(source, response, page)})
    return [
        _build_derivative("metadata", headers, envelope, concurrent_headers, fault),
        *conversions,
    ]


def _extract_page(response: Message, payload_digest: str | None) -> Page | None:
    """Verify the payload digest and extract the page, or return None if not HTML or plain text."""
    headers, body = response.by_name(), response.body
    if "chunked" in headers.get("transfer-encoding", "").lower():
        body = records.decode_chunked(body)
    # Crawlers differ on whether the payload digest is computed before or after dechunking.
    if all(
        records.has_digest_mismatch(payload_digest, payload)
        for payload in (body, response.body)
    ):
        raise InvalidRecordError("payload_digest_mismatch")
    content_type = headers.get("content-type", HTML_TYPES[0]).lower()
    if not content_type.startswith((*HTML_TYPES, "text/plain")):
        return None
    content = records.decode_content_encoding(
        body, headers.get("content-encoding", "").lower()
    )
    text = decode_page(content, content_type)
    return (
        parse_page(text)
        if content_type.startswith(HTML_TYPES)
        else Page(text, None, [], [])
    )


def _build_envelope(
    source: Message, response: Message | None, page: Page | None
) -> dict:
    payload_metadata = {"Actual-Content-Length": len(source.body)}
    if response:
        status_line = dict(
            zip(("Version", "Status", "Reason"), response.first_line.split(" ", 2))
        )
        http_metadata = payload_metadata["HTTP-Response-Metadata"] = {
            "Response-Message": status_line,
            "Headers": _headers_to_dict(response.headers),
            "Entity-Length": len(response.body),
        }
        if page:
            head = {"Title": page.title, "Metas": page.metas}
            http_metadata["HTML-Metadata"] = {"Head": head, "Links": page.links}
    return {
        "Format": source.first_line,
        "WARC-Header-Metadata": _headers_to_dict(source.headers),
        "Payload-Metadata": payload_metadata,
    }


def _headers_to_dict(headers: list[tuple[str, str]]) -> dict[str, str | list[str]]:
    """Map header names to values, collecting the values of repeated headers into a list."""
    grouped = {}
    for name, value in headers:
        grouped.setdefault(name, []).append(value)
    return {
        name: values if values[1:] else values[0] for name, values in grouped.items()
    }


def _build_derivative(
    warc_type: str,
    source_headers: dict[str, str],
    content: str,
    extra_headers: list[tuple],
    fault: str | None,
) -> Derivative:
    block = content.encode()
    refers_to = source_headers["warc-record-id"]
    record_id = f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{refers_to}#{warc_type}').urn}>"
    block_digest = records.digest(block)
    headers = [
        ("WARC-Type", warc_type),
        ("WARC-Record-ID", record_id),
        *(
            (name, source_headers[key])
            for name, key in INHERITED_HEADERS.items()
            if key in source_headers
        ),
        *extra_headers,
        ("WARC-Block-Digest", block_digest),
        ("Content-Type", _CONTENT_TYPES[warc_type]),
    ]
    return Derivative(
        warc_type,
        record_id,
        refers_to,
        source_headers.get("warc-target-uri"),
        block_digest,
        source_headers.get("warc-payload-digest"),
        fault,
        records.build_record(headers, block),
    )


def _to_arrow_batches(
    rows: Iterator[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Group rows into size-bounded Arrow batches. Each row's last field must be the record."""
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += 256 + len(row[-1] or b"")
        if buffered_bytes >= BATCH_BYTES:
            yield pa.record_batch(list(zip(*buffer)), schema=schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.record_batch(list(zip(*buffer)), schema=schema)


def _split_archive(content: bytes) -> Iterator[bytes]:
    raw_stream = BytesIO(content)
    stream = (
        gzip.open(raw_stream) if content.startswith(records.GZIP_MAGIC) else raw_stream
    )
    try:
        while header := _read_next_header(stream):
            length = records.block_length(header)
            block = stream.read(length)
            yield header + block + (b"\r\n\r\n" if len(block) == length else b"")
    except (InvalidRecordError, EOFError, gzip.BadGzipFile, zlib.error):
        yield b""


def _read_next_header(stream: BinaryIO) -> bytes:
    """Read the next record header, including its closing blank line. Return empty bytes at EOF."""
    lines = []
    for line in stream:
        if lines or line.strip():
            lines.append(line)
            if not line.strip():
                break
    return b"".join(lines)
