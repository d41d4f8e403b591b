"""Format chat logs with tool calls: link calls to results, then order, validate and serialize them.

A log has one row per message: ``conv_id``, ``turn``, ``role``, ``text``, and optionally
``tool_calls`` (an array of ``id``, ``name`` and JSON-encoded ``arguments``) and ``tool_call_id``
(which marks the message as a result). An argument ``{"$result": id}`` references a call's result.

The output is topologically sorted over three kinds of edges: from turn to turn, from a call to its
result, and from a result to the calls that depend on it. Calls are sorted within their own message,
which is a single row; all other edges are resolved by a hash join on the call id. As a result, no
task has to hold an entire conversation, regardless of its length.
"""

from collections.abc import Mapping
from contextlib import suppress
from functools import partial
from graphlib import CycleError, TopologicalSorter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    collect_set,
    concat,
    explode,
    lit,
    make_valid_utf8,
    posexplode,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from quayside.llm import json_values
from quayside.llm.frames import make_arrow_udf
from quayside.operators.joins import join_lookup, semi_join
from quayside.operators.running import row_count, with_running_aggregates
from quayside.storage.checkpoints import checkpoint, materialize_with_stats

CALLS_TYPE = "array<struct<id: string, name: string, arguments: string>>"
_VALIDATED_CALLS_TYPE = "array<struct<call_id: string, json: string, needs: array<string>, faults: array<string>>>"
_CALL_KEY = ["conv_id", "call_id"]


def link_tool_calls(log: DataFrame, tools: Mapping[str, Mapping]) -> DataFrame:
    """Return one event per message, call and result. ``tools`` maps tool names to JSON Schemas.

    An event has ``conv_id``, ``kind``, canonical ``json``, validation errors in ``faults``, and
    ``order``, its sort key within the conversation. A result immediately follows its call, wherever
    it was logged. Invalid events are flagged, never dropped. The errors are:

    - for calls: ``missing_id``, ``duplicate_id`` (the first call keeps the id), ``unknown_tool``,
      ``malformed_arguments``, ``invalid_argument: ...``, ``unanswered``, ``unknown_reference``,
      ``forward_reference`` (to a later message) and ``cyclic_reference`` (in or downstream of a
      cycle);
    - for results, which then stay in their own turn: ``orphan_result`` and ``duplicate_result``.

    A duplicate row is not an error: it duplicates its own event, but not its calls. Null turns sort
    first, and ties on turn are broken by a hash. Rows with a null ``conv_id`` form one conversation.
    A null role or text is serialized as null, and texts are never truncated. Other columns are
    ignored, and an empty log produces no events.
    """
    for schema in tools.values():
        json_values.check_schema(schema)
    messages = _select_messages(log)
    validate_udf = make_arrow_udf(
        log.sparkSession,
        partial(checked_calls, tools=dict(tools)),
        _VALIDATED_CALLS_TYPE,
    )
    call_messages = messages.filter(size("tool_calls") > 0).select(
        "conv_id", "message", "tool_calls"
    )
    exploded = call_messages.distinct().select(
        "*", posexplode(validate_udf("tool_calls")).alias("rank", "call")
    )
    calls = checkpoint(
        exploded.select("conv_id", _sort_key("message", 2 * col("rank") + 1), "call.*")
    )
    links = materialize_with_stats(_match_calls_to_results(calls, messages))

    is_result = col("call_id").isNotNull() | col("role").eqNullSafe("tool")
    serialize_udf = make_arrow_udf(log.sparkSession, _message_json, "string")
    serialized = messages.withColumn("json", serialize_udf("role", "text", "call_id"))
    message_events = serialized.filter(~is_result).select(
        "conv_id",
        _sort_key("message", lit(0)),
        lit("message").alias("kind"),
        "json",
        array().cast("array<string>").alias("faults"),
    )
    result_events = _result_events(serialized.filter(is_result), links.for_join())
    return message_events.unionByName(result_events).unionByName(
        _call_events(calls, links.for_join())
    )


def build_transcripts(events: DataFrame, max_events: int = 1_000) -> DataFrame:
    """Aggregate each conversation into a canonical JSON array of events, with counts and errors.

    Events are deduplicated. A conversation with more than ``max_events`` is split across rows,
    numbered by ``part`` from 0. Parts are computed without the texts, which are shuffled only once.
    """
    event_keys = events.select("conv_id", "order")
    oversized = materialize_with_stats(
        event_keys.groupBy("conv_id").count().filter(col("count") > max_events)
    )
    chunked = events.withColumn("part", lit(0).cast("long"))
    if oversized.count:
        oversized_keys = semi_join(event_keys, oversized, ["conv_id"]).distinct()
        ranked = with_running_aggregates(
            oversized_keys, ["conv_id"], ["order"], before={"position": row_count()}
        )
        parts = ranked.selectExpr(
            "conv_id", "order", f"position div {max_events} AS part"
        )
        chunked = join_lookup(
            events,
            materialize_with_stats(parts).for_join(),
            ["conv_id", "order"],
            "left",
        )
    sorted_events = sort_array(collect_set(struct("order", "kind", "faults", "json")))
    grouped = chunked.groupBy("conv_id", zeroifnull("part").alias("part"))
    return grouped.agg(sorted_events.alias("events")).selectExpr(
        "conv_id",
        "part",
        "size(events) AS n_events",
        "size(filter(events.kind, kind -> kind = 'call')) AS n_calls",
        "size(filter(events.faults, own -> size(own) > 0)) AS n_faulty",
        "sort_array(array_distinct(flatten(events.faults))) AS faults",
        "concat('[', array_join(events.json, ','), ']') AS json",
    )


def checked_calls(calls: list[dict | None], tools: Mapping[str, Mapping]) -> list[dict]:
    """Validate and serialize one message's calls, and return them in dependency order."""
    validated = [_validate_call(call or {}, tools) for call in calls]
    index_by_id = {}
    for index, call in enumerate(validated):
        index_by_id.setdefault(call["call_id"], index)
    sorter = TopologicalSorter()
    for index, call in enumerate(validated):
        sorter.add(
            index,
            *(index_by_id[dep_id] for dep_id in call["needs"] if dep_id in index_by_id),
        )
    # After a CycleError, the sorter still yields every call that is not blocked by a cycle.
    with suppress(CycleError):
        sorter.prepare()
    order = []
    while ready := sorted(sorter.get_ready()):
        order += ready
        sorter.done(*ready)
    for index in sorted(set(range(len(validated))).difference(order)):
        validated[index]["faults"].append("cyclic_reference")
        order.append(index)
    return [validated[index] for index in order]


def _validate_call(call: dict, tools: Mapping[str, Mapping]) -> dict:
    call_id = call.get("id")
    name = call.get("name")
    raw_arguments = call.get("arguments")
    event = {"type": "tool_call", "id": call_id, "name": name}
    dependencies = []
    errors = []
    if call_id is None:
        errors.append("missing_id")
    if name not in tools:
        errors.append("unknown_tool")
    try:
        arguments = event["arguments"] = json_values.parse(raw_arguments or "{}")
    except ValueError:
        event["raw_arguments"] = raw_arguments
        errors.append("malformed_arguments")
    else:
        dependencies = sorted(set(json_values.iter_references(arguments)))
        violations = json_values.iter_violations(arguments, tools.get(name, True))
        errors += [f"invalid_argument: {violation}" for violation in violations]
    json = json_values.canonical(event, json_values.MAX_DEPTH + 1)
    return {"call_id": call_id, "json": json, "needs": dependencies, "faults": errors}


def _message_json(role: str | None, text: str | None, call_id: str | None) -> str:
    if call_id is not None or role == "tool":
        return json_values.canonical(
            {"type": "tool_result", "id": call_id, "content": text}
        )
    return json_values.canonical({"type": "message", "role": role, "content": text})


def _select_messages(log: DataFrame) -> DataFrame:
    """Select the standard log columns and add ``message``, a key that identifies and sorts rows."""
    calls, call_id = lit(None), lit(None)
    if "tool_calls" in log.columns:
        calls = transform(
            "tool_calls", lambda c: struct(c["id"], c["name"], c["arguments"])
        )
    if "tool_call_id" in log.columns:
        call_id = col("tool_call_id")
    messages = log.select(
        *("conv_id", "turn", "role", make_valid_utf8("text").alias("text")),
        calls.cast(CALLS_TYPE).alias("tool_calls"),
        call_id.cast("string").alias("call_id"),
    )
    tiebreaker = xxhash64(to_json(struct("role", "tool_calls", "call_id")), "text")
    return messages.withColumn("message", struct("turn", tiebreaker.alias("tie")))


def _match_calls_to_results(calls: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the first ``call`` and first result (``answer``) per conversation and call id."""
    occurrences = calls.select(*_CALL_KEY, "order").unionByName(
        messages.select(*_CALL_KEY, "message"), allowMissingColumns=True
    )
    grouped = occurrences.filter(col("call_id").isNotNull()).groupBy(*_CALL_KEY)
    return grouped.agg(F.min("order").alias("call"), F.min("message").alias("answer"))


def _result_events(results: DataFrame, links: DataFrame) -> DataFrame:
    has_call = col("call").isNotNull()
    is_first_result = has_call & (col("answer") == col("message"))
    after_call = _sort_key("call.message", col("call.step") + 1)
    return join_lookup(results, links.hint("shuffle_hash"), _CALL_KEY, "left").select(
        "conv_id",
        when(is_first_result, after_call)
        .otherwise(_sort_key("message", lit(0)))
        .alias("order"),
        lit("result").alias("kind"),
        "json",
        _error_array(
            orphan_result=~has_call, duplicate_result=has_call & ~is_first_result
        ).alias("faults"),
    )


def _call_events(calls: DataFrame, links: DataFrame) -> DataFrame:
    hinted_links = links.hint("shuffle_hash")
    dependencies = calls.select("conv_id", "order", explode("needs").alias("call_id"))
    invalid_refs = (
        join_lookup(dependencies, hinted_links, _CALL_KEY, "left")
        .groupBy("conv_id", "order")
        .agg(
            bool_or(col("call").isNull()).alias("unknown"),
            bool_or(col("call.message") > col("order.message")).alias("forward"),
        )
        .filter("unknown OR forward")
    )
    linked = join_lookup(
        join_lookup(calls, hinted_links, _CALL_KEY, "left"),
        invalid_refs,
        ["conv_id", "order"],
        "left",
    )
    is_first_call = col("call") == col("order")
    link_errors = _error_array(
        duplicate_id=~is_first_call,
        unanswered=is_first_call & col("answer").isNull(),
        unknown_reference=col("unknown"),
        forward_reference=col("forward"),
    )
    errors = concat("faults", link_errors).alias("faults")
    return linked.select("conv_id", "order", lit("call").alias("kind"), "json", errors)


def _sort_key(message_column: str, step: Column) -> Column:
    return struct(col(message_column).alias("message"), step.alias("step")).alias(
        "order"
    )


def _error_array(**conditions: Column) -> Column:
    return array_compact(
        array(*(when(condition, name) for name, condition in conditions.items()))
    )
