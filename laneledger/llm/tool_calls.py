"""Convert chat logs with tool use to canonical JSON that pairs each call with its result.

Messages have `conv_id`, `turn`, `role` and `text`. A message may include `tool_calls`, an array of
(`id`, `name`, `arguments` as JSON). A message with role `tool` holds the result for `tool_call_id`,
regardless of its position in the log. An argument `{"$result": id}` references another call's result.

Calls, results and references are hash-joined on conversation and call id, and collected only per
message. No step holds a whole conversation in memory, so conversations can be any length. Messages
are shuffled once and results twice: first by call id, then by the key of the calling message.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator, Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laneledger.llm import json_values
from laneledger.llm.batches import split_batches_by_size
from laneledger.llm.columns import once

TOOL_CALLS_SCHEMA = "array<struct<id: string, name: string, arguments: string>>"
TURNS_PER_PART = 1_000

_BATCH_BYTES = 4 * 2**20
# Composite key that identifies a message. `tag` is a 64-bit hash of its content.
_KEY_COLUMNS = ("conv_id", "turn", "tag")
_CONTENT_COLUMNS = ("role", "text", "calls", "answers")
_LINKED_SCHEMA = "conv_id long, turn long, role string, n_calls int, problems array<string>, json string"

Schemas = Mapping[str, Mapping]


def link_tool_calls(messages: DataFrame, schemas: Schemas) -> DataFrame:
    """Return one row per message, with each tool result merged into the calling message.

    `schemas` maps each tool to the JSON Schema of its arguments. Returns `conv_id`, `turn`, `role`,
    `n_calls`, `problems` and the message as canonical `json`. Calls are sorted topologically, with
    ties in their original order. A call may depend on calls in the same message or in earlier
    turns, so ordering by turn puts the whole conversation in topological order.

    Invalid records are never dropped. `problems` lists "kind: call id" entries of these kinds:

    missing_id, duplicate_id: a call has no id, or its id is not unique within the conversation.
        For duplicates, the result is attached to the first message that uses the id.
    unknown_tool, malformed_arguments, invalid_arguments: the last includes the path and keyword.
    unknown_reference, forward_reference: no call has that id, or none before this message does.
    cyclic_reference: the call is part of a cycle or depends on one. These calls are ordered last.
    missing_result, early_result: a call has no result, or its result is not in a later turn.
    orphan_result, duplicate_result: a result has no matching call, or is not the call's first
        result by turn and then content hash. It remains a separate message.

    Identical rows are deduplicated, and distinct messages in the same turn are all kept. Rows with
    a null `conv_id` form one conversation, and a null turn is never considered out of order. A null
    role or text is null in the JSON, and null or empty arguments become `{}`. The two tool columns
    are optional. `messages` is scanned three times and must not change between scans.
    """
    for schema in schemas.values():
        json_values.require_supported(schema)
    normalized = _normalize_messages(messages)
    is_standalone = F.col("answers").isNull() | (F.size("calls") > 0)
    combined = normalized.filter(is_standalone).unionByName(
        _findings(normalized), allowMissingColumns=True
    )
    enriched = combined.groupBy(*_KEY_COLUMNS).agg(
        *(F.max(name).alias(name) for name in _CONTENT_COLUMNS),
        F.collect_set("finding").alias("findings"),
    )

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = {"conv_id": pa.int64(), "turn": pa.int64(), "role": pa.string()}
        types |= {
            "n_calls": pa.int32(),
            "problems": pa.list_(pa.string()),
            "json": pa.string(),
        }
        for batch in split_batches_by_size(batches, _BATCH_BYTES):
            rows = [_Message(row, schemas).render() for row in batch.to_pylist()]
            yield pa.RecordBatch.from_pylist(rows, pa.schema(types))

    return enriched.drop("tag").mapInArrow(render, _LINKED_SCHEMA)


def build_transcripts(
    linked: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Aggregate linked messages into `{"messages": [...]}` per conversation, in bounded-size parts.

    Returns `conv_id`, `part`, `n_messages`, `valid` and `json`. Part n starts at turn
    n * `turns_per_part`, and null turns go in the null part. A part is valid if none of its messages
    has a problem and each has a unique, non-null turn. If several messages share a turn, the one
    whose JSON sorts first is kept.
    """
    is_invalid = (
        F.bool_or(F.size("problems") > 0) | (F.count("*") > 1) | F.col("turn").isNull()
    )
    turns = linked.groupBy("conv_id", "turn").agg(
        F.min("json").alias("json"), is_invalid.alias("faulty")
    )
    sorted_json = F.sort_array(F.collect_list(F.struct("turn", "json")))["json"]
    return turns.groupBy(
        "conv_id", F.floor(F.col("turn") / turns_per_part).alias("part")
    ).agg(
        F.count("*").alias("n_messages"),
        (~F.bool_or("faulty")).alias("valid"),
        F.concat(
            F.lit('{"messages":['), F.concat_ws(",", sorted_json), F.lit("]}")
        ).alias("json"),
    )


def _normalize_messages(messages: DataFrame) -> DataFrame:
    """Normalize messages to the standard key and content columns."""

    def select_call_fields(call: Column) -> Column:
        return F.struct(
            *(call[name].alias(name) for name in ("id", "name", "arguments"))
        )

    calls = F.array()
    if "tool_calls" in messages.columns:
        calls = F.coalesce(
            F.transform(F.array_compact("tool_calls"), select_call_fields), calls
        )
    tool_call_id = (
        F.col("tool_call_id") if "tool_call_id" in messages.columns else F.lit(None)
    )
    normalized = messages.select(
        F.col("conv_id").cast("long"),
        F.col("turn").cast("long"),
        "role",
        "text",
        F.when(F.col("role") == "tool", tool_call_id.cast("string")).alias("answers"),
        once(calls.cast(TOOL_CALLS_SCHEMA)).alias("calls"),
    )
    content_hash = F.xxhash64("text", F.to_json(F.struct("role", "calls", "answers")))
    return normalized.withColumn("tag", content_hash)


def _explode_id_usages(messages: DataFrame, **ids: Column) -> DataFrame:
    """Explode each array in `ids` into one row per non-null `id`, with the array's name as `use`."""

    def label_ids(usage: str) -> Column:
        return F.transform(
            ids[usage], lambda id_: F.struct(F.lit(usage).alias("use"), id_.alias("id"))
        )

    usages = messages.select(
        *_KEY_COLUMNS, "text", F.inline(F.concat(*map(label_ids, ids)))
    )
    result_text = F.when(F.col("use") == "result", F.col("text"))
    return usages.filter(F.col("id").isNotNull()).withColumn("text", result_text)


def _build_call_index(usages: DataFrame) -> DataFrame:
    """Return each call id's first calling message, first result, and whether other messages reuse it."""
    sort_key = F.struct(F.col("turn").isNull().alias("undated"), "turn", "tag")
    call_key, result_key = (
        F.when(F.col("use") == usage, sort_key) for usage in ("call", "result")
    )
    aggregated = usages.groupBy("conv_id", "id").agg(
        F.min(call_key).alias("first"),
        F.max(call_key).alias("last"),
        F.min(result_key).alias("result"),
    )
    return aggregated.filter(F.col("first").isNotNull()).select(
        F.col("conv_id").alias("call_conv_id"),
        F.col("id").alias("call_id"),
        F.col("first.turn").alias("call_turn"),
        F.col("first.tag").alias("call_tag"),
        (F.col("first") != F.col("last")).alias("shared"),
        F.col("result.turn").alias("result_turn"),
        F.col("result.tag").alias("result_tag"),
    )


def _findings(messages: DataFrame) -> DataFrame:
    """Return cross-message results and problems as a `finding` (`kind`, `id`, `text`) by message key.

    A result is rekeyed to its calling message. Orphan and duplicate results keep their own key and
    content.
    """

    @F.arrow_udf("array<string>")
    def extract_external_references(calls: pa.Array) -> pa.Array:
        return pa.array(
            map(_external_references, calls.to_pylist()), pa.list_(pa.string())
        )

    id_arrays = {"call": F.col("calls.id"), "result": F.array("answers")}
    call_index = _build_call_index(_explode_id_usages(messages, **id_arrays))
    with_references = messages.withColumn(
        "references", extract_external_references("calls")
    )
    usages = _explode_id_usages(
        with_references, reference=F.col("references"), **id_arrays
    )
    # The null-safe join key forces a separate shuffle of the index, so Spark can split skewed ids.
    join_condition = F.col("conv_id").eqNullSafe(F.col("call_conv_id")) & (
        F.col("id") == F.col("call_id")
    )
    joined = usages.join(call_index.hint("shuffle_hash"), join_condition, "left")

    usage, turn, tag, text = map(F.col, ("use", "turn", "tag", "text"))
    is_unmatched = F.col("call_id").isNull()
    is_early = turn <= F.col("call_turn")
    is_first = turn.eqNullSafe(F.col("result_turn")) & tag.eqNullSafe(
        F.col("result_tag")
    )
    reference_error = F.when(is_unmatched, "unknown_reference").when(
        is_early, "forward_reference"
    )
    kind = (
        F.when(usage == "call", F.when(F.col("shared"), "duplicate_id"))
        .when(usage == "reference", reference_error)
        .when(is_unmatched, "orphan_result")
        .when(~is_first, "duplicate_result")
        .when(is_early, "early_result")
        .otherwise("result")
    )
    is_linked = (usage == "result") & is_first
    is_unlinked = (usage == "result") & ~is_first
    return joined.filter(kind.isNotNull()).select(
        "conv_id",
        F.when(is_linked, F.col("call_turn")).otherwise(turn).alias("turn"),
        F.when(is_linked, F.col("call_tag")).otherwise(tag).alias("tag"),
        F.when(is_unlinked, "tool").alias("role"),
        F.when(is_unlinked, text).alias("text"),
        F.when(is_unlinked, F.col("id")).alias("answers"),
        F.struct(kind.alias("kind"), "id", F.when(is_linked, text).alias("text")).alias(
            "finding"
        ),
    )


def _parse_arguments(call: Mapping[str, Any]) -> tuple[Any, bool]:
    """Return a call's parsed arguments and True, or the raw text and False if they are malformed."""
    try:
        return json_values.parse(call["arguments"] or "{}"), True
    except ValueError:
        return call["arguments"], False


def _iter_references(value: Any) -> Iterator[str]:
    if (call_id := json_values.reference(value)) is not None:
        yield call_id.encode(errors="replace").decode()
    for child in json_values.children(value):
        yield from _iter_references(child)


def _external_references(calls: list[dict[str, Any]]) -> list[str]:
    """Return the ids referenced by a message's calls, excluding those defined in the same message."""
    candidates = (
        call
        for call in calls
        if json_values.may_contain_reference(call["arguments"] or "")
    )
    referenced_ids = {
        id_
        for call in candidates
        for id_ in _iter_references(_parse_arguments(call)[0])
    }
    return sorted(referenced_ids - {call["id"] for call in calls})


def _topological_order(dependencies: list[set[int]]) -> list[int]:
    """Sort nodes topologically with Kahn's algorithm, breaking ties by lowest index.

    Nodes that are part of a cycle or depend on one are omitted.
    """
    in_degree = [len(node_deps) for node_deps in dependencies]
    dependents = defaultdict(list)
    for node, node_deps in enumerate(dependencies):
        for dependency in node_deps:
            dependents[dependency].append(node)
    ready = [node for node, degree in enumerate(in_degree) if not degree]
    order = []
    while ready:
        order.append(heapq.heappop(ready))
        for node in dependents[order[-1]]:
            in_degree[node] -= 1
            if not in_degree[node]:
                heapq.heappush(ready, node)
    return order


class _Message:
    """Validates and renders one message using the findings joined to its call ids."""

    def __init__(self, row: dict[str, Any], schemas: Schemas) -> None:
        self._row = row
        self._schemas = schemas
        self._calls = row["calls"] or []
        self._findings = {
            (finding["kind"], finding["id"]): finding["text"]
            for finding in row["findings"]
        }
        self._places: dict[str | None, list[int]] = {}
        for index, call in enumerate(self._calls):
            self._places.setdefault(call["id"], []).append(index)
        self._problems: set[str] = set()

    def render(self) -> dict[str, Any]:
        row = self._row
        content = {"role": row["role"], "content": row["text"]}
        if row["role"] == "tool":
            content["tool_call_id"] = row["answers"]
            if row["answers"] is None:
                self._note("orphan_result")
            elif kind := self._found(
                row["answers"], "orphan_result", "duplicate_result"
            ):
                self._note(kind, row["answers"])
        if self._calls:
            content["tool_calls"] = self._ordered_calls()
        return row | {
            "n_calls": len(self._calls),
            "problems": sorted(self._problems),
            "json": json_values.canonical(content),
        }

    def _found(self, call_id: str, *kinds: str) -> str | None:
        """Return the first of `kinds` that has a finding for `call_id`, or None."""
        return next((kind for kind in kinds if (kind, call_id) in self._findings), None)

    def _note(self, kind: str, *details: str | None) -> None:
        self._problems.add(": ".join(filter(None, (kind, *details))))

    def _ordered_calls(self) -> list[dict[str, Any]]:
        calls = [
            self._validated(call) | self._result(call["id"]) for call in self._calls
        ]
        order = _topological_order([self._needs(call) for call in calls])
        unresolved = sorted(set(range(len(calls))) - set(order))
        for index in unresolved:
            self._note("cyclic_reference", calls[index]["id"])
        return [calls[index] for index in order + unresolved]

    def _validated(self, call: dict[str, Any]) -> dict[str, Any]:
        arguments, is_well_formed = _parse_arguments(call)
        if not is_well_formed:
            self._note("malformed_arguments", call["id"])
        if call["name"] not in self._schemas:
            self._note("unknown_tool", call["id"])
        elif is_well_formed:
            for violation in json_values.find_violations(
                arguments, self._schemas[call["name"]]
            ):
                self._note("invalid_arguments", call["id"], violation)
        return call | {"arguments": arguments}

    def _result(self, call_id: str | None) -> dict[str, Any]:
        if call_id is None:
            self._note("missing_id")
            return {}
        if len(self._places[call_id]) > 1 or self._found(call_id, "duplicate_id"):
            self._note("duplicate_id", call_id)
        kind = self._found(call_id, "result", "early_result")
        if kind != "result":
            self._note(kind or "missing_result", call_id)
        return {"result": self._findings[kind, call_id]} if kind else {}

    def _needs(self, call: dict[str, Any]) -> set[int]:
        """Return the indexes of the calls in this message that `call` depends on."""
        dependencies = set()
        for referenced_id in _iter_references(call["arguments"]):
            if referenced_id in self._places:
                dependencies.add(self._places[referenced_id][0])
            elif kind := self._found(
                referenced_id, "unknown_reference", "forward_reference"
            ):
                self._note(kind, call["id"])
        return dependencies
