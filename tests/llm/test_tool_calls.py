"""Tests for linking tool calls to their results. All conversations are synthetic."""

import json

import pytest

from quayside.llm import json_values
from quayside.llm.tool_calls import CALLS_TYPE, link_tool_calls, build_transcripts
from tests.building import make_df
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.texts import with_conflicting_columns

BASE_LOG_SCHEMA = "conv_id long, turn long, role string, text string"
TOOL_LOG_SCHEMA = f"{BASE_LOG_SCHEMA}, tool_calls {CALLS_TYPE}, tool_call_id string"
TOOLS = {
    "add": {
        "type": "object",
        "properties": {"terms": {"type": "array", "items": {"type": "number"}}},
        "required": ["terms"],
        "additionalProperties": False,
    }
}


def add(call_id, *terms):
    arguments = {"terms": [{"$result": t} if isinstance(t, str) else t for t in terms]}
    return {"id": call_id, "name": "add", "arguments": json.dumps(arguments, indent=1)}


def make_tool_call_row(conv_id, turn, *calls):
    return (conv_id, turn, "assistant", None, list(calls))


def result(conv_id, turn, call_id, text="ok"):
    return (conv_id, turn, "tool", text, None, call_id)


def test_calls_and_results_are_in_dependency_order(spark):
    rows = [
        (1, 0, "user", 'Sum "it"\n\x1f é'),
        make_tool_call_row(
            1, 1, add("c", "a", "b"), add("b", "a", 2.50), add("a", 1e0)
        ),
        result(1, 2, "c", "4.5"),
        (1, 3, "assistant", "Done"),
        result(1, 4, "a", "1"),
        result(1, 5, "b", "3.5"),
    ]
    [actual] = collect_rows(
        build_transcripts(
            link_tool_calls(make_df(spark, rows + rows, TOOL_LOG_SCHEMA), TOOLS)
        )
    )
    expected = [
        '{"content":"Sum \\"it\\"\\n\\u001f é","role":"user","type":"message"}',
        '{"content":null,"role":"assistant","type":"message"}',
        '{"arguments":{"terms":[1]},"id":"a","name":"add","type":"tool_call"}',
        '{"content":"1","id":"a","type":"tool_result"}',
        '{"arguments":{"terms":[{"$result":"a"},2.5]},"id":"b","name":"add","type":"tool_call"}',
        '{"content":"3.5","id":"b","type":"tool_result"}',
        '{"arguments":{"terms":[{"$result":"a"},{"$result":"b"}]},"id":"c","name":"add",'
        '"type":"tool_call"}',
        '{"content":"4.5","id":"c","type":"tool_result"}',
        '{"content":"Done","role":"assistant","type":"message"}',
    ]
    assert actual == (1, 0, 9, 3, 0, [], f"[{','.join(expected)}]")


def test_reports_every_fault_without_dropping_events(spark, as_if_large):
    def make_call_and_result(conv_id, call):
        return [make_tool_call_row(conv_id, 0, call), result(conv_id, 1, "a")]

    rows = [
        make_tool_call_row(0, 0, add("a", 1)),
        result(1, 0, "a"),
        *make_call_and_result(2, add("a", 1)),
        result(2, 2, "a", "again"),
        *make_call_and_result(3, add("a", 1)),
        make_tool_call_row(3, 2, add("a", 2)),
        *make_call_and_result(4, add("a", 1) | {"name": "multiply"}),
        *make_call_and_result(5, add("a") | {"arguments": '{"terms": [NaN]}'}),
        *make_call_and_result(6, add("a", True)),
        *make_call_and_result(7, add("a", "a")),
        *make_call_and_result(8, add("a", "nowhere")),
        *make_call_and_result(9, add("a", "b")),
        make_tool_call_row(9, 2, add("b", "a")),
        result(9, 3, "b"),
        make_tool_call_row(10, 0, add(None, 1)),
    ]
    expected = [
        (2, "unanswered"),
        (1, "orphan_result"),
        (4, "duplicate_result"),
        (5, "duplicate_id"),
        (3, "unknown_tool"),
        (3, "malformed_arguments"),
        (3, "invalid_argument: $.terms[0] type"),
        (3, "cyclic_reference"),
        (3, "unknown_reference"),
        (6, "forward_reference"),
        (2, "missing_id"),
    ]
    transcripts_df = build_transcripts(
        link_tool_calls(make_df(spark, rows, TOOL_LOG_SCHEMA), TOOLS)
    )
    assert_same_rows(
        transcripts_df.select("conv_id", "n_events", "n_faulty", "faults"),
        [
            (conv_id, n_events, 1, (fault,))
            for conv_id, (n_events, fault) in enumerate(expected)
        ],
    )


def test_long_conversation_is_split_into_parts(spark, as_if_large):
    rows = [
        make_tool_call_row(1, n, add(f"c{n}", f"c{n - 1}" if n else 0))
        for n in range(100)
    ]
    rows += [result(1, 500 - n, f"c{n}") for n in range(100)] + [
        (2, 0, "user", "Hello")
    ]
    parts_df = build_transcripts(
        link_tool_calls(make_df(spark, rows, TOOL_LOG_SCHEMA), TOOLS), max_events=70
    )
    actual = sorted(
        collect_rows(parts_df.select("conv_id", "part", "n_events", "n_faulty", "json"))
    )
    expected_counts = [(1, part, 70, 0) for part in range(4)] + [
        (1, 4, 20, 0),
        (2, 0, 1, 0),
    ]
    assert [row[:4] for row in actual] == expected_counts
    call_ids = [event.get("id") for row in actual[:5] for event in json.loads(row[4])]
    assert call_ids == [
        call_id for n in range(100) for call_id in (None, f"c{n}", f"c{n}")
    ]


def test_edge_case_rows(spark):
    rows = [
        (None, None, None, None),
        (None, 0, "user", "x" * 300_000),
        (None, 0, "user", ""),
    ]
    messages_df = with_conflicting_columns(
        make_df(spark, rows, BASE_LOG_SCHEMA), "order", "message", "call_id", "json"
    )
    [(conv_id, transcript_json)] = collect_rows(
        build_transcripts(link_tool_calls(messages_df, {})).select("conv_id", "json")
    )
    contents = [event["content"] for event in json.loads(transcript_json)]
    assert conv_id is contents[0] is None
    assert sorted(contents[1:]) == ["", "x" * 300_000]

    empty_calls_df = make_df(
        spark,
        [make_tool_call_row(1, 0, None, {}), (1, 1, "tool", None, [], None)],
        TOOL_LOG_SCHEMA,
    )
    faults = ("missing_id", "orphan_result", "unknown_tool")
    assert_same_rows(
        build_transcripts(link_tool_calls(empty_calls_df, TOOLS)).select(
            "n_events", "faults"
        ),
        [(4, faults)],
    )
    assert build_transcripts(link_tool_calls(empty_calls_df.limit(0), TOOLS)).isEmpty()


def test_canonical_json():
    raw_json = '{"\\ufb33": 1E21, "😀": [1e-7, 0.000001, -0.0, 1e20, 4.50],"a":12345678901234567890}'
    assert json_values.canonical(json_values.parse(raw_json)) == (
        '{"a":12345678901234567890,"😀":[1e-7,0.000001,0,100000000000000000000,4.5],"דּ":1e+21}'
    )


@pytest.mark.parametrize(
    "text", ['{"a":1,"a":2}', "1e999", '"\\ud800"', "{} x", "[" * 99 + "]" * 99]
)
def test_rejects_json_without_canonical_form(text):
    with pytest.raises(ValueError):
        json_values.parse(text)


def test_schema_keywords():
    properties = {
        "count": {"type": "integer", "minimum": 1, "maximum": 3},
        "unit": {"enum": ["m", 1]},
        "code": {
            "anyOf": [{"type": "null"}, {"type": "string", "pattern": "^[A-Z]+$"}]
        },
        "tags": {"maxItems": 1, "items": {"minLength": 2}},
    }
    schema = {
        "properties": properties,
        "required": ["count"],
        "additionalProperties": False,
    }
    assert not list(
        json_values.iter_violations({"count": 2.0, "unit": 1, "code": None}, schema)
    )
    assert list(
        json_values.iter_violations(
            {"unit": True, "code": "x", "tags": ["ab", "c"], "z": 0}, schema
        )
    ) == [
        "$.count required",
        "$.unit enum",
        "$.code anyOf",
        "$.tags maxItems",
        "$.tags[1] minLength",
        "$.z unexpected",
    ]
    with pytest.raises(ValueError, match="multipleOf"):
        json_values.check_schema({"properties": {"count": {"multipleOf": 2}}})
