"""SQL expression builders for text spans. None is quadratic in text length or span count.

A span has ``start`` (inclusive) and ``end`` (exclusive) offsets in code points.
"""

CONTEXT_CHARACTERS = 32
_BYTE_ORDER_MARK = "X'0000FEFF'"


def let(name: str, value: str, body: str) -> str:
    """Bind ``name`` to ``value`` within ``body``, evaluating ``value`` only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def prefix_scan(numbers: str, combine: str) -> str:
    """Build an inclusive scan of non-negative numbers using ``combine``, such as ``"{} + {}"``.

    Appending to an array copies it, so this makes O(log n) passes with a doubling stride instead.
    """
    passes = "sequence(0, CAST(log2(size(numbers) + 1) AS int))"
    step = combine.format(
        "here", "coalesce(get(so_far, place - shiftleft(1, pass)), 0)"
    )
    merge_lambda = f"(so_far, pass) -> transform(so_far, (here, place) -> {step})"
    return let("numbers", numbers, f"aggregate({passes}, numbers, {merge_lambda})")


def find_matches(text: str, kind: str, pattern: str) -> str:
    """Find the leftmost non-overlapping matches of ``pattern`` as spans.

    Each span has its ``kind``, its ``value``, and ``before`` and ``after`` context that stops at
    the adjacent match.
    """
    span = f"""named_struct(
        'kind', '{kind}', 'start', ends[n] - length(value), 'end', ends[n], 'value', value,
        'before', substring(gaps[n], -{CONTEXT_CHARACTERS}),
        'after', substring(gaps[n + 1], 1, {CONTEXT_CHARACTERS}))"""
    ends = prefix_scan(
        "transform(found, (value, n) -> length(gaps[n]) + length(value))", "{} + {}"
    )
    spans = let("ends", ends, f"transform(found, (value, n) -> {span})")
    match_spans = let("gaps", f"split({text}, r'{pattern}', -1)", spans)
    matches = f"regexp_extract_all({text}, r'{pattern}', 0)"
    return let("found", matches, f"IF(size(found) = 0, array(), {match_spans})")


def running_max_end(spans: str) -> str:
    """Compute the inclusive running maximum of ``end`` over spans sorted by start."""
    return prefix_scan(f"transform({spans}, span -> span.end)", "greatest({}, {})")


def replace_spans(text: str, spans: str) -> str:
    """Replace each span with a placeholder for its kind, such as ``[EMAIL]``.

    Spans must be sorted by start. Overlapping spans share the first one's placeholder. The text is
    sliced as UTF-32, whose fixed width allows constant-time character indexing.
    """

    def slice_text(start: str, end: str) -> str:
        byte_slice = f"substring(wide, 4 * {start} + 1, 4 * ({end} - {start}))"
        return f"decode(concat({_BYTE_ORDER_MARK}, {byte_slice}), 'UTF-32')"

    previous_end = "coalesce(get(reach, n - 1), 0)"
    segment = (
        f"concat({slice_text(previous_end, 'span.start')}, '[', upper(span.kind), ']')"
    )
    segments = f"transform({spans}, (span, n) -> IF(span.start < {previous_end}, '', {segment}))"
    suffix = slice_text("element_at(reach, -1)", f"length({text})")
    concatenated = f"concat(array_join({segments}, ''), {suffix})"
    replaced = let(
        "wide",
        f"encode({text}, 'UTF-32')",
        let("reach", running_max_end(spans), concatenated),
    )
    return f"IF(size({spans}) = 0, {text}, {replaced})"
