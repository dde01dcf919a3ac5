"""All conversations and tool calls in these tests are synthetic."""

import json
import random

import pytest
from pyspark.sql import functions as F

from skyledger.frames import create_local_dataframe
from skyledger.llm import chat
from skyledger.llm.tool_schemas import validate_arguments
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import uses_python_worker, with_clashing_columns

BASIC_CHAT_SCHEMA = "conv_id long, turn long, role string, text string"
TOOL_SCHEMAS = {
    "any": {"type": "object"},
    "forecast": {
        "type": "object",
        "properties": {
            "city": {
                "type": "string",
                "minLength": 2,
                "maxLength": 9,
                "pattern": "^[A-Z]",
            },
            "days": {"type": "integer", "minimum": 1, "maximum": 7},
            "unit": {"enum": ["C", "F", None]},
            "stops": {
                "type": ["array", "null"],
                "items": {"type": "object", "required": ["x"]},
            },
        },
        "required": ["city"],
        "additionalProperties": False,
    },
}


def make_chat_log_df(spark, rows):
    ddl = f"{BASIC_CHAT_SCHEMA}, call_id string, tool string, depends_on array<string>"
    return with_clashing_columns(create_local_dataframe(spark, rows, ddl))


def make_message(conv_id, turn, role, text):
    return conv_id, turn, role, text, None, None, None


def make_tool_call(conv_id, turn, call_id, *depends_on, arguments="{}"):
    return conv_id, turn, chat.CALL, arguments, call_id, "any", list(depends_on)


def result(conv_id, turn, call_id, text="ok"):
    return conv_id, turn, chat.RESULT, text, call_id, None, None


def test_formats_conversation_as_canonical_json(spark):
    rows = [
        make_message(1, 0, "user", 'Say "é"\n'),
        result(1, 1, "b", "plain text"),
        make_tool_call(1, 2, "b", "a", arguments="{broken"),
        make_tool_call(
            1, 3, "a", arguments='{ "z": [1, {"y": null, "x": 2.50}], "a": "\\u00e9" }'
        ),
        make_message(1, 4, "assistant", None),
        result(1, 5, "a", '{"b": 1, "a": true}'),
    ]

    def make_call_message(call_id, arguments):
        calls = [{"id": call_id, "name": "any", "arguments": arguments}]
        return {"role": "assistant", "tool_calls": calls}

    messages = [
        {"role": "user", "content": 'Say "é"\n'},
        make_call_message("a", {"z": [1, {"y": None, "x": 2.5}], "a": "é"}),
        {"role": "tool", "tool_call_id": "a", "content": {"b": 1, "a": True}},
        make_call_message("b", "{broken"),
        {"role": "tool", "tool_call_id": "b", "content": "plain text"},
        {"role": "assistant", "content": ""},
    ]
    json_options = {"sort_keys": True, "separators": (",", ":"), "ensure_ascii": False}
    expected = json.dumps({"messages": messages}, **json_options)
    formatted_df = chat.format_conversations(
        make_chat_log_df(spark, rows), TOOL_SCHEMAS
    )
    assert collect_sorted_rows(formatted_df) == [
        (1, 0, 6, 2, ["malformed_arguments"], expected)
    ]
    assert not uses_python_worker(formatted_df)


def test_out_of_order_logs_are_sorted_topologically(spark):
    rng, rows, dependencies = random.Random(0), [], {}
    for conv_id in range(30):
        for i in range(5):
            dependencies[conv_id, f"c{i}"] = [
                f"c{j}" for j in range(i) if rng.random() < 0.4
            ]
            rows.append(
                make_tool_call(
                    conv_id,
                    rng.randrange(4) * 200,
                    f"c{i}",
                    *dependencies[conv_id, f"c{i}"],
                )
            )
            rows.append(result(conv_id, rng.randrange(800), f"c{i}"))
    positions = {}
    for row in chat.link_tool_calls(
        make_chat_log_df(spark, rows), TOOL_SCHEMAS
    ).collect():
        message = json.loads(row.json)
        call_id = message.get("tool_call_id") or message["tool_calls"][0]["id"]
        positions[row.conv_id, call_id, row.role] = row.position
        assert row.problems == []
    assert sorted(positions.values()) == sorted(list(range(10)) * 30)
    for (conv_id, call_id), depends_on in dependencies.items():
        call_position = positions[conv_id, call_id, chat.CALL]
        assert positions[conv_id, call_id, chat.RESULT] == call_position + 1
        assert all(
            positions[conv_id, dependency_id, chat.RESULT] < call_position
            for dependency_id in depends_on
        )


def test_sorts_reversed_dependency_chains_of_varying_length(spark):
    lengths = (1, 2, 4, 9)
    rows = [
        make_tool_call(n, -i, f"c{i}", *[f"c{i - 1}"][:i])
        for n in lengths
        for i in range(n)
    ]
    linked_df = chat.link_tool_calls(make_chat_log_df(spark, rows), TOOL_SCHEMAS)
    assert collect_sorted_rows(
        linked_df, "conv_id", "position", "turn", "problems"
    ) == [(n, i, -i, ["unanswered_call"]) for n in lengths for i in range(n)]


def test_invalid_messages_are_retained_and_flagged(spark):
    cases = {
        "cyclic_dependency": [
            make_tool_call(0, 0, "a", "b"),
            make_tool_call(0, 1, "b", "a"),
            make_tool_call(0, 2, "c", "c"),
        ]
        + [result(0, 3, call_id) for call_id in "abc"],
        "missing_turn": [
            make_message(1, None, "user", "late"),
            make_message(1, 5, "user", ""),
        ],
        "orphan_result": [result(2, 0, "a"), result(2, 1, None)],
        "repeated_call_id": [
            make_tool_call(3, 0, "a"),
            make_tool_call(3, 1, "a"),
            result(3, 2, "a"),
        ],
        "repeated_result": [
            make_tool_call(4, 0, "a"),
            result(4, 1, "a"),
            result(4, 2, "a"),
        ],
        "unanswered_call": [make_tool_call(5, 0, "a"), make_tool_call(5, 1, None)],
        "unknown_dependency": [
            make_tool_call(6, 0, "a", "gone", None),
            result(6, 1, "a"),
        ],
        "unknown_role": [
            make_message(7, 0, None, "x" * 200_000),
            make_message(7, 0, "narrator", "tie"),
        ],
    }
    rows = [row for case in cases.values() for row in case] * 2 + [
        make_message(None, 0, "user", "")
    ]
    formatted_df = chat.format_conversations(
        make_chat_log_df(spark, rows), TOOL_SCHEMAS
    )
    assert collect_sorted_rows(formatted_df, "conv_id", "n_messages", "problems") == [
        (conv_id, len(case), [problem])
        for conv_id, (problem, case) in enumerate(cases.items())
    ]


def test_arguments_are_validated_against_schema(spark):
    cases = {
        '{"city": "Oslo", "days": 2.0, "unit": null, "stops": [{"x": 1}]}': [],
        '{"city": "Oslo", "stops": null}': [],
        "{}": ["$.city: required"],
        "[1]": ["$: type"],
        '{"city": 5, "days": "2"}': ["$.city: type", "$.days: type"],
        '{"city": "o", "days": 8}': [
            "$.city: minLength",
            "$.city: pattern",
            "$.days: maximum",
        ],
        '{"city": "Oslo", "days": 0.5}': ["$.days: type", "$.days: minimum"],
        '{"city": "Oslo", "unit": "K", "x": 1}': [
            "$: additionalProperties",
            "$.unit: enum",
        ],
        '{"city": "Oslo", "stops": [{}, 1, {}]}': [
            "$.stops[].x: required",
            "$.stops[]: type",
        ],
        "": ["malformed_arguments"],
    }
    rows = [(i, "forecast", text) for i, text in enumerate(cases)] + [
        (99, "other", "{}")
    ]
    problems_col = validate_arguments(
        F.col("tool"), F.try_parse_json("text"), TOOL_SCHEMAS
    )
    validated_df = create_local_dataframe(
        spark, rows, "i int, tool string, text string"
    ).select("i", problems_col)
    assert [problems for _, problems in collect_sorted_rows(validated_df)] == [
        *cases.values(),
        ["unknown_tool"],
    ]


def test_unsupported_schema_keyword_raises(spark):
    with pytest.raises(ValueError, match="oneOf"):
        validate_arguments(F.col("tool"), F.col("arguments"), {"tool": {"oneOf": []}})


def test_long_conversation_without_tools_is_split_into_parts(spark):
    turns_df = create_local_dataframe(
        spark, [(1, 3 * i - 50, "user", str(i)) for i in range(700)], BASIC_CHAT_SCHEMA
    )
    parts = collect_sorted_rows(
        chat.format_conversations(turns_df, {}, part_messages=300), "part", "json"
    )
    contents = [
        [int(m["content"]) for m in json.loads(text)["messages"]] for _, text in parts
    ]
    assert contents == [list(range(300)), list(range(300, 600)), list(range(600, 700))]


def test_messages_with_null_turns_are_distributed_across_parts(spark):
    turns_df = create_local_dataframe(
        spark, [(1, None, "user", str(i)) for i in range(1000)], BASIC_CHAT_SCHEMA
    )
    sizes = [
        n
        for (n,) in collect_sorted_rows(
            chat.format_conversations(turns_df, {}, 100), "n_messages"
        )
    ]
    assert sum(sizes) == 1000 and max(sizes) < 150


def test_empty_input(spark):
    assert chat.format_conversations(
        make_chat_log_df(spark, []), TOOL_SCHEMAS
    ).isEmpty()
