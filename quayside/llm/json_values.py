"""Strict parsing, canonical serialization and schema validation of JSON values."""

import json
import math
import re
from collections.abc import Iterator, Mapping
from decimal import Decimal

MAX_DEPTH = 64

_encode_json = json.JSONEncoder(ensure_ascii=False).encode
_TYPE_CHECKS = {
    "null": lambda value: value is None,
    "boolean": lambda value: isinstance(value, bool),
    "integer": lambda value: type(value) is int
    or type(value) is float
    and value.is_integer(),
    "number": lambda value: type(value) in (int, float),
    "string": lambda value: isinstance(value, str),
    "array": lambda value: isinstance(value, list),
    "object": lambda value: isinstance(value, dict),
}
# Maps each single-value constraint keyword to (applicable type, predicate).
_LIMIT_CHECKS = {
    "minimum": ("number", lambda value, limit: value >= limit),
    "maximum": ("number", lambda value, limit: value <= limit),
    "minLength": ("string", lambda value, limit: len(value) >= limit),
    "maxLength": ("string", lambda value, limit: len(value) <= limit),
    "pattern": ("string", lambda value, pattern: re.search(pattern, value)),
    "minItems": ("array", lambda value, limit: len(value) >= limit),
    "maxItems": ("array", lambda value, limit: len(value) <= limit),
}
_STRUCTURAL_KEYWORDS = {
    "type",
    "enum",
    "anyOf",
    "items",
    "properties",
    "required",
    "additionalProperties",
}
_ANNOTATION_KEYWORDS = {
    "title",
    "description",
    "default",
    "examples",
    "format",
    "$schema",
}


def parse(text: str) -> object:
    """Parse JSON text, raising ``ValueError`` if it is invalid or cannot be canonicalized.

    Rejects duplicate keys, non-finite numbers, lone surrogates and excessive nesting.
    """
    try:
        value = json.loads(text, object_pairs_hook=_reject_duplicate_keys)
    except RecursionError as error:
        raise ValueError("nested too deeply") from error
    canonical(value).encode()
    return value


def canonical(value: object, depth_left: int = MAX_DEPTH) -> str:
    """Serialize a value as canonical JSON (RFC 8785), except that integers keep full precision."""
    if depth_left < 0:
        raise ValueError("nested too deeply")
    if isinstance(value, dict):
        keys = sorted(value, key=lambda key: key.encode("utf-16-be"))
        members = (
            f"{_encode_json(key)}:{canonical(value[key], depth_left - 1)}"
            for key in keys
        )
        return "{" + ",".join(members) + "}"
    if isinstance(value, list):
        return "[" + ",".join(canonical(item, depth_left - 1) for item in value) + "]"
    return _format_number(value) if isinstance(value, float) else _encode_json(value)


def get_reference(value: object) -> str | None:
    """Return the call id if the value is a ``{"$result": id}`` reference, otherwise ``None``."""
    call_id = (
        value.get("$result") if isinstance(value, dict) and len(value) == 1 else None
    )
    return call_id if isinstance(call_id, str) else None


def iter_references(value: object) -> Iterator[str]:
    """Recursively yield the call ids referenced in a value."""
    if (call_id := get_reference(value)) is not None:
        yield call_id
    elif isinstance(value, dict | list):
        for child in value.values() if isinstance(value, dict) else value:
            yield from iter_references(child)


def check_schema(schema: Mapping | bool) -> None:
    """Reject a JSON Schema with keywords that ``iter_violations`` would silently ignore."""
    if isinstance(schema, bool):
        return
    if (
        unknown := schema.keys()
        - _LIMIT_CHECKS.keys()
        - _STRUCTURAL_KEYWORDS
        - _ANNOTATION_KEYWORDS
    ):
        raise ValueError(f"unsupported schema keywords: {', '.join(sorted(unknown))}")
    subschemas = [
        schema[name] for name in ("items", "additionalProperties") if name in schema
    ]
    for subschema in [
        *subschemas,
        *schema.get("anyOf", []),
        *schema.get("properties", {}).values(),
    ]:
        check_schema(subschema)


def iter_violations(
    value: object, schema: Mapping | bool, path: str = "$"
) -> Iterator[str]:
    """Yield JSON Schema violations as ``path keyword`` strings. References match any type."""
    if schema is False:
        yield f"{path} unexpected"
    if isinstance(schema, bool) or get_reference(value) is not None:
        return
    types = schema.get("type", list(_TYPE_CHECKS))
    if not any(
        _TYPE_CHECKS[name](value)
        for name in ([types] if isinstance(types, str) else types)
    ):
        yield f"{path} type"
        return
    if "enum" in schema and canonical(value) not in map(canonical, schema["enum"]):
        yield f"{path} enum"
    if all(
        any(iter_violations(value, option)) for option in schema.get("anyOf", [True])
    ):
        yield f"{path} anyOf"
    for keyword, (json_type, predicate) in _LIMIT_CHECKS.items():
        if (
            keyword in schema
            and _TYPE_CHECKS[json_type](value)
            and not predicate(value, schema[keyword])
        ):
            yield f"{path} {keyword}"
    if isinstance(value, list):
        for index, item in enumerate(value):
            yield from iter_violations(
                item, schema.get("items", True), f"{path}[{index}]"
            )
    if isinstance(value, dict):
        required = schema.get("required", [])
        additional_schema = schema.get("additionalProperties", True)
        yield from (f"{path}.{key} required" for key in required if key not in value)
        for key, child in value.items():
            property_schema = schema.get("properties", {}).get(key, additional_schema)
            yield from iter_violations(child, property_schema, f"{path}.{key}")


def _reject_duplicate_keys(pairs: list[tuple[str, object]]) -> dict:
    members = dict(pairs)
    if len(members) < len(pairs):
        raise ValueError("a key is repeated")
    return members


def _format_number(value: float) -> str:
    if not math.isfinite(value):
        raise ValueError("not a finite number")
    if not value:
        return "0"
    return format(
        Decimal(repr(value)).normalize(), "f" if 1e-6 <= abs(value) < 1e21 else "e"
    )
