"""Extract text, title, links and meta tags from HTML pages, tolerating malformed markup."""

import codecs
import re
from contextlib import suppress
from html import unescape
from typing import NamedTuple

# Elements whose opening and closing tags produce a line break.
BLOCK_ELEMENTS = frozenset(
    "address article aside blockquote br caption dd div dl dt figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 header hr li main nav ol option p pre section table"
    " td th title tr ul".split()
)
# Maps each link element to its URL attribute.
LINK_ELEMENTS = {
    "a": "href",
    "area": "href",
    "link": "href",
    "img": "src",
    "iframe": "src",
}
# Byte order marks take precedence over any declared charset.
BOM_ENCODINGS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}
# Browsers decode these charsets using a superset, and pages that declare them rely on that.
ENCODING_SUPERSETS = {
    "ascii": "cp1252",
    "iso8859-1": "cp1252",
    "iso8859-9": "cp1254",
    "gb2312": "gb18030",
    "gbk": "gb18030",
    "euc_kr": "cp949",
    "shift_jis": "cp932",
}

# Unclosed markup extends to the end of the page, as in a browser. This also keeps matching linear.
_MARKUP = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
        |(?:script[\s/>].*?(?:</script\s*>|\Z)|style[\s/>].*?(?:</style\s*>|\Z))
        |(/?[a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"?|=\s*+'[^']*+'?|=)*+)>?
        |[!?][^>]*+>?)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*=\s*(?:"([^"]*)"?|'([^']*)'?|(\S*)))?""")
_CHARSET = re.compile(rb"""charset\s*=\s*["']?([\w-]+)""", re.IGNORECASE)
_OVERLONG_ENTITY = re.compile("&#[0-9]{32,};?")


class Page(NamedTuple):
    """Content extracted from an HTML page. Link URLs are not resolved."""

    text: str
    title: str | None
    links: list[dict[str, str]]
    metas: list[dict[str, str]]


def decode_page(content: bytes, content_type: str) -> str:
    """Decode a page using the charset from its BOM, header or markup, falling back to UTF-8."""
    for bom, charset in BOM_ENCODINGS.items():
        if content.startswith(bom):
            return content.decode(charset, "replace")
    header_match = _CHARSET.search(content_type.encode())
    charset_match = header_match or _CHARSET.search(content, 0, 1024)
    with suppress(LookupError, UnicodeError):
        charset = (
            codecs.lookup(charset_match[1].decode()).name if charset_match else "utf-8"
        )
        # Ignore a UTF-16 declaration in the markup: it was readable as ASCII, so it must be wrong.
        if charset != "utf-8" and (header_match or not charset.startswith("utf-16")):
            content = content.decode(
                ENCODING_SUPERSETS.get(charset, charset), "replace"
            ).encode()
    return content.decode(errors="replace")


def parse_page(markup: str) -> Page:
    """Parse HTML into a ``Page``, one text line per block, without scripts, styles or comments."""
    tokens = _MARKUP.split(markup)
    lines = []
    line_parts = [tokens[0]]
    title = None
    links = []
    metas = []
    for tag, attributes, following_text in zip(
        tokens[1::3], tokens[2::3], tokens[3::3]
    ):
        name = tag.lower() if tag else ""
        if name.lstrip("/") in BLOCK_ELEMENTS:
            lines.append("".join(line_parts))
            line_parts = []
            if name == "title" and title is None:
                title = _normalize_text(following_text)
        elif name in LINK_ELEMENTS:
            if url := _parse_attributes(attributes).get(LINK_ELEMENTS[name]):
                path = f"{name.upper()}@/{LINK_ELEMENTS[name]}"
                anchor_fields = (
                    {"text": _normalize_text(following_text)} if name == "a" else {}
                )
                links.append({"path": path, "url": url, **anchor_fields})
        elif name == "meta":
            metas.append(_parse_attributes(attributes))
        line_parts.append(following_text)
    lines.append("".join(line_parts))
    return Page(
        "\n".join(filter(None, map(_normalize_text, filter(None, lines)))),
        title,
        links,
        metas,
    )


def _normalize_text(text: str) -> str:
    return " ".join(_unescape_entities(text).split())


def _unescape_entities(text: str) -> str:
    return unescape(_OVERLONG_ENTITY.sub("�", text)) if "&" in text else text


def _parse_attributes(raw_attributes: str) -> dict[str, str]:
    matches = reversed(_ATTRIBUTE.findall(raw_attributes))
    return {
        name.lower(): _unescape_entities("".join(value_groups))
        for name, *value_groups in matches
    }
