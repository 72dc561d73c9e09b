"""Tests for tool call linking, ordering, validation and serialisation. All chats are synthetic."""

import json
import random

import pytest
from pyspark.sql import functions as F

from tests.builders import table
from tests.llm.texts import assert_no_python_udfs, explain_and_materialise
from wardpulse.llm import tool_calls
from wardpulse.llm.tool_calls import MESSAGE_SCHEMA, link_tool_calls, build_transcripts

BOOKING_SCHEMA = {
    "type": "object",
    "required": ["city"],
    "additionalProperties": False,
    "properties": {
        "city": {"type": "string"},
        "nights": {"type": "integer", "minimum": 1, "maximum": 30},
        "board": {"enum": ["none", 2]},
        "note": {"type": ["string", "null"]},
        "guests": {
            "items": {"required": ["age"], "properties": {"age": {"type": "number"}}}
        },
    },
}


def call(call_id, *depends_on, name="any", arguments="{}"):
    return {
        "id": call_id,
        "name": name,
        "arguments": arguments,
        "after": list(depends_on),
    }


def make_call_message(conv_id, turn, *calls):
    return conv_id, turn, "assistant", None, list(calls), None


def make_result_message(conv_id, turn, call_id, text="done"):
    return conv_id, turn, "tool", text, None, call_id


def format_messages(spark, rows, **options):
    tools = [
        ("book", json.dumps(BOOKING_SCHEMA)),
        ("any", None),
        ("any", None),
        (None, "{}"),
    ]
    conflicting_columns = dict.fromkeys(
        ["id", "json", "place", "calls", "name"], F.lit("extra")
    )
    messages = (
        table(spark, rows, MESSAGE_SCHEMA).coalesce(2).withColumns(conflicting_columns)
    )
    linked = link_tool_calls(
        messages, table(spark, tools, "name string, parameters string")
    )
    return build_transcripts(linked, **options)


def test_transcript_is_ordered_canonical_json(spark, capsys, monkeypatch):
    monkeypatch.setattr(tool_calls, "materialise", explain_and_materialise)
    monkeypatch.setattr(tool_calls, "stored", lambda df, _: explain_and_materialise(df))
    arguments = '{ "z": [1.50, {"b": null, "a": "\\u00e9"}],\n "a": true }'
    rows = [
        (1, 0, "user", 'Say "hi"\n', None, None),
        make_call_message(
            1,
            1,
            call("second", "first", arguments=arguments),
            call("first", arguments="{oops"),
        ),
        make_result_message(1, 2, "second", "B"),
        (1, 3, "user", "Well?", [], None),
        make_result_message(1, 4, "first", "A"),
    ]
    result = format_messages(spark, rows[::-1] * 2)
    assert_no_python_udfs(result, capsys)
    [row] = result.collect()
    assert row[:4] == (1, 0, 5, ["first: malformed_arguments"])
    assert row.transcript == (
        '{"messages":[{"content":"Say \\"hi\\"\\n","role":"user"},'
        '{"content":"","role":"assistant","tool_calls":[{"arguments":"{oops","id":"first","name":'
        '"any"},{"arguments":{"a":true,"z":[1.5,{"a":"é","b":null}]},"id":"second","name":"any"}]},'
        '{"content":"A","role":"tool","tool_call_id":"first"},'
        '{"content":"B","role":"tool","tool_call_id":"second"},{"content":"Well?","role":"user"}]}'
    )


@pytest.fixture(scope="module")
def faults(spark):
    """Return (input rows, expected problems, output rows) for each synthetic conversation."""
    problems_by_arguments = {
        '{"city": "Oslo", "nights": 30.0, "board": 2, "note": null, "guests": [{"age": 1.5}]}': [],
        '{"nights": 31, "pet": 1}': [
            "missing $.city",
            "out_of_range $.nights",
            "unexpected $.pet",
        ],
        '{"city": 5, "nights": 1.5}': ["wrong_type $.city", "wrong_type $.nights"],
        '{"city": "7", "nights": -2}': ["out_of_range $.nights"],
        '{"city": "", "nights": "99"}': ["wrong_type $.nights"],
        '{"city": null, "board": "2"}': ["not_in_enum $.board", "wrong_type $.city"],
        '{"city": "", "guests": [{}, {"age": "9"}]}': [
            "missing $.guests[0].age",
            "wrong_type $.guests[1].age",
        ],
        "[]": ["wrong_type $"],
        '{"city": "a", "city": "b"}': ["malformed_arguments"],
        None: ["malformed_arguments"],
    }
    cases = [
        (
            [
                make_call_message(n, 0, call("a", name="book", arguments=text)),
                make_result_message(n, 1, "a"),
            ],
            [f"a: {problem}" for problem in problems],
        )
        for n, (text, problems) in enumerate(problems_by_arguments.items())
    ]
    cases += [
        (
            [make_call_message(20, 0, call("a", name="gone"))],
            ["a: no_result", "a: unknown_tool"],
        ),
        ([make_result_message(21, 0, "a")], ["a: result_without_call"]),
        (
            [make_result_message(22, 0, "a"), make_call_message(22, 1, call("a"))],
            ["a: result_before_call"],
        ),
        (
            [
                row
                for n in (0, 2)
                for row in (
                    make_call_message(23, n, call("a")),
                    make_result_message(23, n + 1, "a"),
                )
            ],
            ["a: reused_id", "a: several_results"],
        ),
        (
            [
                make_call_message(24, 0, call("a", "b"), call("b", "a")),
                make_result_message(24, 1, "a"),
                make_result_message(24, 1, "b"),
            ],
            ["a: dependency_cycle", "b: dependency_cycle"],
        ),
        (
            [
                make_call_message(25, 0, call("a", "b")),
                make_call_message(25, 1, call("b", "a", None)),
                make_result_message(25, 2, "a"),
            ],
            ["a: unknown_dependency b", "b: no_result"],
        ),
        (
            [make_call_message(26, 0, None, call(None, name=None))],
            ["missing_id", "unknown_tool"],
        ),
        (
            [
                make_call_message(None, 0, call("a")),
                make_result_message(None, 1, "a", "long " * 200_000),
            ],
            [],
        ),
        ([(27, None, None, None, None, None)], []),
    ]
    actual = format_messages(
        spark, [row for rows, _ in cases for row in rows]
    ).collect()
    return [
        (rows, expected, [r for r in actual if r.conv_id == rows[0][0]])
        for rows, expected in cases
    ]


def test_reports_each_problem_without_dropping_messages(faults):
    for rows, problems, [row] in faults:
        assert row.problems == problems, row.conv_id
        assert (
            len(json.loads(row.transcript)["messages"]) == row.n_messages == len(rows)
        )


def test_validates_arguments_to_full_schema_depth(spark):
    schema = BOOKING_SCHEMA
    valid_args = {"city": "Oslo"}
    invalid_args = {"nights": "two"}
    for _ in range(10):
        schema = {"properties": {"legs": {"items": schema}}}
        valid_args = {"legs": [valid_args]}
        invalid_args = {"legs": [invalid_args]}
    rows = [make_result_message(n, 1, "a") for n in (0, 1)]
    for n, value in enumerate([valid_args, invalid_args]):
        rows.append(
            make_call_message(n, 0, call("a", name="trip", arguments=json.dumps(value)))
        )
    tools = table(
        spark, [("trip", json.dumps(schema))], "name string, parameters string"
    )
    actual = build_transcripts(
        link_tool_calls(table(spark, rows, MESSAGE_SCHEMA), tools)
    ).collect()
    path = "$" + ".legs[0]" * 10
    assert {row.conv_id: row.problems for row in actual} == {
        0: [],
        1: [f"a: missing {path}.city", f"a: wrong_type {path}.nights"],
    }


def test_splits_long_conversation_into_parts_with_calls_in_dependency_order(spark):
    rng, rows, deps = random.Random(1), [], {}
    for turn in range(0, 600, 2):
        ids = [f"{turn}-{i}" for i in range(rng.randint(1, 7))]
        deps |= {
            call_id: rng.sample(ids[:n], rng.randint(0, n))
            for n, call_id in enumerate(ids)
        }
        rows.append(
            make_call_message(
                1,
                turn,
                *(
                    call(call_id, *deps[call_id])
                    for call_id in rng.sample(ids, len(ids))
                ),
            )
        )
        rows += [
            make_result_message(1, turn + rng.randint(1, 300), call_id)
            for call_id in ids
        ]

    parts = sorted(format_messages(spark, rows, turns_per_part=100).collect())
    assert [(part.part, part.problems) for part in parts] == [(i, []) for i in range(6)]
    messages = [
        message for part in parts for message in json.loads(part.transcript)["messages"]
    ]
    call_order = [
        tool_call["id"]
        for message in messages
        for tool_call in message.get("tool_calls", [])
    ]
    assert call_order == [
        message["tool_call_id"] for message in messages if message["role"] == "tool"
    ]
    assert all(
        call_order.index(dep) < call_order.index(call_id)
        for call_id in deps
        for dep in deps[call_id]
    )


def test_splits_skewed_conversation_id_into_bounded_sections_in_turn_order(spark):
    messages_per_turn = [3, 8, 400, 1, 1, 15]
    messages = [
        (turn, f"{turn}-{n}")
        for turn, count in enumerate(messages_per_turn)
        for n in range(count)
    ]
    rows = [(None, turn, "user", text, None, None) for turn, text in messages]
    rows += [(1, turn, "user", "again", None, None) for turn in (0, 1)] * 50

    actual = format_messages(spark, rows, rows_per_section=10).collect()
    assert [(row.section, row.n_messages) for row in actual if row.conv_id == 1] == [
        (0, 2)
    ]
    sections = sorted(
        (row.section, row.transcript) for row in actual if row.conv_id is None
    )
    texts = [
        [message["content"] for message in json.loads(text)["messages"]]
        for _, text in sections
    ]
    assert max(map(len, texts)) < 30
    ordered_texts = [text for section in texts for text in section]
    assert sorted(ordered_texts) == sorted(text for _, text in messages)
    assert [int(text[0]) for text in ordered_texts] == [turn for turn, _ in messages]


def test_empty_input_returns_no_transcripts(spark):
    assert format_messages(spark, []).collect() == []
