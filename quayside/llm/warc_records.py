"""Parse and build WARC records (ISO 28500), and decode the HTTP responses they contain."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterable
from functools import partial
from typing import NamedTuple

import pyarrow as pa

VERSION = "WARC/1.1"
# Guards against decompression bombs.
MAX_INFLATED_BYTES = 64 * 1024 * 1024
DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
GZIP_MAGIC = b"\x1f\x8b"

_READ_BYTES = 16 * 1024
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_FOLD = re.compile(r"\r?\n[ \t]+")
_CHUNK_SIZE = re.compile(rb"(?:\r?\n)?([0-9A-Fa-f]+)[^\n]*\n")


class InvalidRecordError(ValueError):
    """Raised when a record cannot be processed. The message is the fault code."""


class Message(NamedTuple):
    """A WARC or HTTP message: start line, ordered headers (including duplicates) and body."""

    first_line: str
    headers: list[tuple[str, str]]
    body: bytes

    def by_name(self) -> dict[str, str]:
        """Return the first value of each header, keyed by lowercase name."""
        return {name.lower(): value for name, value in reversed(self.headers)}


def parse_record(record: bytes) -> Message:
    """Parse a WARC record into a message whose body is the content block."""
    message = _parse(record, b"WARC/", "malformed_record")
    length = _declared_length(message)
    if length > len(message.body):
        raise InvalidRecordError("truncated_record")
    return Message(message.first_line, message.headers, message.body[:length])


def block_length(header: bytes) -> int:
    """Return the content block length declared in a record header."""
    return _declared_length(_parse(header, b"WARC/", "malformed_record"))


def parse_response(block: bytes) -> Message:
    """Parse an HTTP response without decoding its body."""
    return _parse(block, b"HTTP/", "not_http")


def build_record(headers: Iterable[tuple[str, str]], block: bytes) -> bytes:
    """A whole WARC record; its ``Content-Length`` is added."""
    lines = [VERSION, *map(": ".join, headers), f"Content-Length: {len(block)}"]
    return b"".join(["\r\n".join(lines).encode(), b"\r\n\r\n", block, b"\r\n\r\n"])


def digest(content: bytes) -> str:
    """Compute a digest in the conventional WARC format, ``sha1:<base32>``."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def has_digest_mismatch(expected_digest: str | None, content: bytes) -> bool:
    """Return whether the content fails a hex or base32 digest check.

    A missing digest or unsupported algorithm does not count as a mismatch.
    """
    algorithm, _, expected = (expected_digest or "").lower().partition(":")
    if algorithm not in DIGEST_ALGORITHMS:
        return False
    actual = hashlib.new(algorithm, content).digest()
    if expected == actual.hex():
        return False
    return expected.rstrip("=") != base64.b32encode(actual).decode().lower().rstrip("=")


def decode_chunked(body: bytes) -> bytes:
    """Decode chunked transfer encoding. A body the crawler already dechunked is returned as is."""
    chunks, offset = [], 0
    while (size_match := _CHUNK_SIZE.match(body, offset)) and (
        size := int(size_match[1], 16)
    ):
        offset = min(size_match.end() + size, len(body))
        chunks.append(body[size_match.end() : offset])
    return b"".join(chunks) if chunks or size_match else body


def decode_content_encoding(body: bytes, encodings: str) -> bytes:
    """Decode a body's ``Content-Encoding``, which may list several codecs in the order applied."""
    for encoding in reversed(encodings.replace(",", " ").split()):
        if encoding not in _DECODERS:
            raise InvalidRecordError("unknown_encoding")
        try:
            body = body and _DECODERS[encoding](body)
        except (OSError, zlib.error) as error:
            raise InvalidRecordError("corrupt_encoding") from error
        if len(body) > MAX_INFLATED_BYTES:
            raise InvalidRecordError("too_large")
    return body


def _inflate(body: bytes) -> bytes:
    """Decompress gzip members, a zlib stream or raw deflate data.

    The format is detected from the bytes because servers use the encoding names interchangeably.
    """
    has_zlib_header = body[0] & 0x8F == 8 and int.from_bytes(body[:2]) % 31 == 0
    has_wrapper = has_zlib_header or body.startswith(GZIP_MAGIC)
    content, offset = bytearray(), 0
    while offset == 0 or body.startswith(GZIP_MAGIC, offset):
        decompressor = zlib.decompressobj(
            zlib.MAX_WBITS | 32 if has_wrapper else -zlib.MAX_WBITS
        )
        while not decompressor.eof:
            if not (chunk := body[offset : offset + _READ_BYTES]):
                raise zlib.error("the stream is cut off")
            content += decompressor.decompress(chunk)
            offset += len(chunk) - len(decompressor.unused_data)
            if len(content) > MAX_INFLATED_BYTES:
                return bytes(content)
    return bytes(content)


def _decompress(codec: str, body: bytes) -> bytes:
    content = bytearray()
    with pa.input_stream(pa.py_buffer(body), codec) as stream:
        while len(content) <= MAX_INFLATED_BYTES and (
            chunk := stream.read(_READ_BYTES)
        ):
            content += chunk
    return bytes(content)


# Decompression stops shortly after the output exceeds MAX_INFLATED_BYTES.
_DECODERS = {
    "identity": bytes,
    "gzip": _inflate,
    "x-gzip": _inflate,
    "deflate": _inflate,
    "br": partial(_decompress, "brotli"),
    "zstd": partial(_decompress, "zstd"),
}


def _declared_length(record: Message) -> int:
    length = record.by_name().get("content-length", "")
    if not re.fullmatch("[0-9]{1,9}", length):
        raise InvalidRecordError("malformed_record")
    return int(length)


def _parse(content: bytes, prefix: bytes, fault: str) -> Message:
    separator = _BLANK_LINE.search(content) if content.startswith(prefix) else None
    if not separator:
        raise InvalidRecordError(fault)
    try:
        header_text = content[: separator.start()].decode()
    except UnicodeDecodeError:
        header_text = content[: separator.start()].decode("latin-1")
    first_line, *lines = _FOLD.sub(" ", header_text).replace("\r", "").split("\n")
    fields = (line.partition(":") for line in lines)
    headers = [(name.strip(), value.strip()) for name, _, value in fields]
    return Message(first_line, headers, content[separator.end() :])
