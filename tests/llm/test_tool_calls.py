"""All chat turns, tools and results in this module are synthetic test data."""

import json
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from laneledger.llm.json_values import (
    canonical,
    parse,
    require_supported,
    find_violations,
)
from laneledger.llm.tool_calls import (
    TOOL_CALLS_SCHEMA,
    link_tool_calls,
    build_transcripts,
)
from tests.llm.corpora import physical_plan, with_conflicting_columns

MESSAGE_SCHEMA = (
    "conv_id long, turn long, role string, text string,"
    f" tool_calls {TOOL_CALLS_SCHEMA}, tool_call_id string"
)
LOOKUP_TOOL_SCHEMA = {
    "type": "object",
    "required": ["q"],
    "additionalProperties": False,
    "properties": {
        "q": {"type": "string", "minLength": 1},
        "n": {"type": ["integer", "null"], "maximum": 5},
        "tags": {"type": "array", "items": {"enum": ["a", 1]}, "uniqueItems": True},
        "at": {"anyOf": [{"type": "string", "pattern": "^x"}, {"const": 0}]},
    },
}
TOOL_SCHEMAS = {"lookup": LOOKUP_TOOL_SCHEMA}


def call(call_id, needs=None, arguments=None, name="lookup"):
    return (
        call_id,
        name,
        arguments or json.dumps({"q": {"$result": needs} if needs else "x"}),
    )


def make_tool_call_message(conv_id, turn, *calls):
    return conv_id, turn, "assistant", None, list(calls), None


def answers(conv_id, turn, call_id, text="done"):
    return conv_id, turn, "tool", text, None, call_id


def run_link_tool_calls(spark, rows):
    messages_df = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    return link_tool_calls(
        with_conflicting_columns(messages_df, "message", "calls", "json"), TOOL_SCHEMAS
    )


def test_serializes_to_canonical_json():
    text = '{ "b": [1.0, -0.0, 1e21, 1.5e-7, 0.000001, 12345678901234567890],\n'
    text += ' "a": "\\u00e9\\n\\ud800"}'
    expected = (
        '{"a":"é\\n\\ud800","b":[1,0,1e+21,1.5e-7,0.000001,12345678901234567890]}'
    )
    assert canonical(parse(text)) == expected
    assert canonical({"דּ": 1, "😀": 2}) == '{"😀":2,"דּ":1}'


@given(
    st.recursive(
        st.none() | st.booleans() | st.integers() | st.floats(-1e15, 1e15) | st.text(),
        lambda children: st.lists(children) | st.dictionaries(st.text(), children),
        max_leaves=10,
    )
)
def test_canonical_json_round_trips(value):
    assert parse(canonical(value)) == value


@pytest.mark.parametrize(
    "text", ["{", '{"a":1,"a":2}', "NaN", "1e999", "[" * 99 + "]" * 99]
)
def test_rejects_malformed_json(text):
    with pytest.raises(ValueError):
        parse(text)


@pytest.mark.parametrize(
    ("arguments", "expected"),
    [
        ({"q": "x", "n": 5.0, "tags": ["a", 1], "at": 0}, []),
        ({"q": {"$result": "c"}, "n": None}, []),
        ([], ["$: type"]),
        ({"n": True, "z": 1}, ["$.q: required", "$.n: type", "$.z: not allowed"]),
        (
            {"q": "", "n": 6, "at": "y"},
            ["$.at: anyOf", "$.n: maximum", "$.q: minLength"],
        ),
        (
            {"q": "x", "tags": [1, 1.0, True]},
            ["$.tags: uniqueItems", "$.tags[2]: enum"],
        ),
    ],
)
def test_reports_schema_violations(arguments, expected):
    assert list(find_violations(arguments, LOOKUP_TOOL_SCHEMA)) == expected


def test_rejects_unsupported_schema_keyword():
    with pytest.raises(ValueError, match="oneOf"):
        require_supported({"properties": {"a": {"oneOf": []}}})


def test_sorts_calls_topologically_and_links_results(spark):
    rows = [
        answers(1, 4, "a", "first"),
        (1, 0, "user", "Hi", None, None),
        make_tool_call_message(
            1, 1, call("c", needs="b"), call("free"), call("b", needs="a"), call("a")
        ),
        answers(1, 2, "c", "third"),
        answers(1, 3, "b", "second"),
        answers(1, 5, "free", None),
        make_tool_call_message(1, 6, call("later", needs="c")),
        answers(1, 2000, "later"),
        (1, 2001, "assistant", "Bye", [], None),
        make_tool_call_message(2, 0, call("a")),
        answers(2, 1, "a", "its own"),
    ]
    parts = {
        (row.conv_id, row.part): row
        for row in build_transcripts(run_link_tool_calls(spark, rows)).collect()
    }
    assert {key: row.n_messages for key, row in parts.items()} == {
        (1, 0): 3,
        (1, 2): 1,
        (2, 0): 1,
    }
    assert all(row.valid for row in parts.values())
    calls = json.loads(parts[1, 0].json)["messages"][1]["tool_calls"]
    expected = [("free", None), ("a", "first"), ("b", "second"), ("c", "third")]
    assert [(tool_call["id"], tool_call["result"]) for tool_call in calls] == expected
    assert parts[2, 0].json == (
        '{"messages":[{"content":null,"role":"assistant","tool_calls":'
        '[{"arguments":{"q":"x"},"id":"a","name":"lookup","result":"its own"}]}]}'
    )


def test_reports_exactly_the_expected_validation_errors(spark):
    def make_messages_with_results(*calls):
        return [
            make_tool_call_message(0, 1, *calls),
            *(answers(0, 2, tool_call[0]) for tool_call in calls),
        ]

    cases = {
        ("missing_id",): [make_tool_call_message(0, 1, call(None))],
        ("duplicate_id: a",): make_messages_with_results(call("a"), call("a")),
        ("unknown_tool: a",): make_messages_with_results(call("a", name=None)),
        ("malformed_arguments: a",): make_messages_with_results(
            call("a", arguments="{")
        ),
        ("invalid_arguments: a: $.q: required",): make_messages_with_results(
            ("a", "lookup", None)
        ),
        ("unknown_reference: a",): make_messages_with_results(call("a", needs="z")),
        ("forward_reference: z",): [
            make_tool_call_message(0, 0, call("z", "a")),
            answers(0, 3, "z"),
        ]
        + make_messages_with_results(call("a")),
        ("cyclic_reference: a", "cyclic_reference: b"): make_messages_with_results(
            call("a", "b"), call("b", "a")
        ),
        ("missing_result: a",): [make_tool_call_message(0, 1, call("a"))],
        ("early_result: a",): [
            make_tool_call_message(0, 1, call("a")),
            answers(0, 0, "a"),
        ],
        ("orphan_result", "orphan_result: a"): [
            answers(0, 1, "a"),
            answers(0, 2, None),
        ],
        ("duplicate_result: a",): [
            *make_messages_with_results(call("a")),
            answers(0, 2, "a", "done again"),
        ],
    }
    rows = [
        (conv_id, *row[1:])
        for conv_id, case in enumerate(cases.values())
        for row in case
    ]
    linked_rows = run_link_tool_calls(spark, rows).collect()
    for conv_id, expected in enumerate(cases):
        problems = sorted(
            problem
            for row in linked_rows
            if row.conv_id == conv_id
            for problem in row.problems
        )
        assert tuple(problems) == expected


def test_handles_nulls_duplicates_conflicting_turns_and_long_dependency_chains(spark):
    chain = [call(f"c{step}", needs=f"c{step + 1}") for step in range(2000)] + [
        call("c2000")
    ]
    rows = [
        make_tool_call_message(None, None, call("a"), None),
        answers(None, None, "a", "x" * 10**6),
    ] * 2
    rows += [
        (1, 0, None, None, None, None),
        (1, 0, "user", "", None, None),
        make_tool_call_message(2, 0, *chain),
    ]
    linked_df = run_link_tool_calls(spark, rows)
    linked_rows = sorted(
        linked_df.collect(), key=lambda row: (row.conv_id or 0, row.json)
    )
    assert [row.conv_id for row in linked_rows] == [None, 1, 1, 2]
    assert linked_rows[0].problems == [] and len(linked_rows[0].json) > 10**6
    assert linked_rows[2].json == '{"content":null,"role":null}'
    ordered_ids = [
        tool_call["id"] for tool_call in json.loads(linked_rows[3].json)["tool_calls"]
    ]
    assert ordered_ids == [tool_call[0] for tool_call in reversed(chain)]
    assert not any(row.valid for row in build_transcripts(linked_df).collect())


def test_duplicate_call_id_links_result_to_first_message(spark):
    rows = [
        make_tool_call_message(1, 0, call("a")),
        answers(1, 1, "a"),
        make_tool_call_message(1, 2, call("a")),
    ]
    rows_by_turn = {row.turn: row for row in run_link_tool_calls(spark, rows).collect()}
    assert (
        rows_by_turn[0].problems == ["duplicate_id: a"]
        and '"result":"done"' in rows_by_turn[0].json
    )
    assert rows_by_turn[2].problems == ["duplicate_id: a", "missing_result: a"]


def test_handles_escaped_reference_and_result_message_with_tool_calls(spark):
    escaped_call = call("b", arguments='{"q": {"\\u0024result": "z"}}')
    rows = [
        make_tool_call_message(1, 0, call("a")),
        (1, 1, "tool", "done", [escaped_call], "a"),
        answers(1, 2, "b"),
    ]
    rows_by_turn = {row.turn: row for row in run_link_tool_calls(spark, rows).collect()}
    assert [rows_by_turn[turn].problems for turn in sorted(rows_by_turn)] == [
        [],
        ["unknown_reference: b"],
    ]
    assert all('"result":"done"' in row.json for row in rows_by_turn.values())


def test_skewed_call_id_uses_aqe_skew_join(spark, settings):
    settings(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    rows = [
        make_tool_call_message(1, 0, call("a")),
        *(answers(1, turn, "a", str(turn)) for turn in range(1, 5001)),
    ]
    linked_df = run_link_tool_calls(spark, rows)
    problem_counts = Counter(tuple(row.problems) for row in linked_df.collect())
    assert problem_counts == {(): 1, ("duplicate_result: a",): 4999}
    assert "ShuffledHashJoin(skew=true)" in physical_plan(linked_df)


def test_handles_missing_tool_columns_and_empty_input(spark):
    text_only_df = spark.createDataFrame(
        [(1, 0, "user", "Hi")], ["conv_id", "turn", "role", "text"]
    )
    assert (
        link_tool_calls(text_only_df, {}).first().json
        == '{"content":"Hi","role":"user"}'
    )
    assert build_transcripts(run_link_tool_calls(spark, [])).collect() == []
