"""Test tool call matching, ordering, validation and serialization on synthetic conversations."""

import json
from itertools import product

import pytest
from pyspark.sql import functions as F

from ordermill.llm.chat import format_chats
from ordermill.llm.json_schema import find_violations
from tests.llm.corpus import make_df, uses_python_workers, with_conflicting_columns

CHAT_LOG_SCHEMA = "conv_id long, turn long, role string, text string"

WEATHER_TOOL_SCHEMA = {
    "type": "object",
    "properties": {
        "city": {"type": "string", "minLength": 2, "pattern": "^[A-Z]"},
        "days": {"type": "integer", "minimum": 1, "maximum": 7},
        "unit": {"enum": ["C", "F", None]},
        "hours": {"type": "array", "items": {"type": "number"}, "maxItems": 2},
    },
    "required": ["city"],
    "additionalProperties": False,
}
TOOLS = {"weather": WEATHER_TOOL_SCHEMA, "ping": {"type": "object"}}


def tool_call(conv_id, turn, call_id, name="ping", **extra_fields):
    return (
        conv_id,
        turn,
        "tool_call",
        json.dumps({"name": name, "id": call_id, **extra_fields}),
    )


def result(conv_id, turn, call_id, content="ok"):
    return conv_id, turn, "tool_result", json.dumps({"id": call_id, "content": content})


def tool_call_with_result(conv_id, turn, call_id, **kwargs):
    return [tool_call(conv_id, turn, call_id, **kwargs), result(conv_id, 9, call_id)]


ROWS = [
    (1, 3, "assistant", "Mild."),
    result(1, 7, "w", {"high": 21.5, "dry": True}),
    tool_call(1, 1, "w", "weather", arguments={"days": 2.0, "city": "Zürich"}),
    *[(1, 0, "user", 'Say "weather"\n')] * 2,
    *tool_call_with_result(2, 1, "a", depends_on=["b", "d"]),
    *tool_call_with_result(2, 1, "b", depends_on=["c", "z"]),
    *tool_call_with_result(2, 1, "c"),
    *tool_call_with_result(2, 1, "d"),
    *tool_call_with_result(2, 0, "z"),
    *tool_call_with_result(3, 1, "a", depends_on=["b"]),
    *tool_call_with_result(3, 1, "b", depends_on=["a"]),
    *tool_call_with_result(4, 1, "a", depends_on=["nowhere"]),
    *[tool_call(5, 0, "a"), result(6, 0, "a")],
    *[*tool_call_with_result(7, 0, "a"), tool_call(7, 1, "a")],
    *tool_call_with_result(8, 0, "a", name="launch"),
    *tool_call_with_result(9, 0, "a", name="weather", arguments='{"days": 9}'),
    *[(10, 0, "tool_call", "{broken"), (10, 1, "tool_result", None)],
    *[(None, None, None, None), *tool_call_with_result(None, 1, "a")],
]


@pytest.fixture(scope="module")
def chats(spark):
    formatted_df = format_chats(
        with_conflicting_columns(make_df(spark, ROWS, CHAT_LOG_SCHEMA)), TOOLS
    )
    assert not uses_python_workers(formatted_df)
    return {row.conv_id: row for row in formatted_df.collect()}


def test_tool_result_follows_call_in_canonical_json(chats):
    weather_call = {
        "id": "w",
        "name": "weather",
        "arguments": {"city": "Zürich", "days": 2},
    }
    messages = [
        {"role": "user", "content": 'Say "weather"\n'},
        {"role": "assistant", "tool_calls": [weather_call]},
        {"role": "tool", "tool_call_id": "w", "content": {"dry": True, "high": 21.5}},
        {"role": "assistant", "content": "Mild."},
    ]
    json_options = {"sort_keys": True, "separators": (",", ":"), "ensure_ascii": False}
    assert tuple(chats[1]) == (
        1,
        0,
        4,
        1,
        [],
        json.dumps({"messages": messages}, **json_options),
    )


def test_tool_calls_are_topologically_sorted(chats):
    messages = json.loads(chats[2].json)["messages"]
    assert [message["tool_calls"][0]["id"] for message in messages[::2]] == list(
        "zcdba"
    )
    assert [message["tool_call_id"] for message in messages[1::2]] == list("zcdba")


def test_reports_validation_errors_without_dropping_messages(chats):
    assert {
        conv_id: (row.n_messages, row.problems) for conv_id, row in chats.items()
    } == {
        1: (4, []),
        2: (10, []),
        3: (4, ["dependency cycle"]),
        4: (2, ["unmet dependency"]),
        5: (1, ["call without result"]),
        6: (1, ["result without call"]),
        7: (3, ["repeated identifier"]),
        8: (2, ["unknown tool"]),
        9: (2, ["weather.days: maximum", "weather: required city"]),
        10: (2, ["unreadable tool message"]),
        None: (3, ["missing role", "missing turn"]),
    }
    assert all(
        len(json.loads(row.json)["messages"]) == row.n_messages
        for row in chats.values()
    )


def test_splits_long_conversation_into_ordered_parts(spark):
    rows = [(1, i // 10, "user", f"{i:02}") for i in range(25)] * 2 + [
        (2, 0, "user", "short")
    ]
    parts_df = format_chats(
        make_df(spark, rows, CHAT_LOG_SCHEMA), {}, entries_per_part=4
    ).orderBy("conv_id", "part")
    texts = [
        [m["content"] for m in json.loads(row.json)["messages"]]
        for row in parts_df.collect()
    ]
    assert list(map(len, texts)) == [4] * 6 + [1, 1]
    assert sum(texts, []) == [*(f"{i:02}" for i in range(25)), "short"]


def test_json_edge_cases_produce_valid_json(spark):
    values = [
        "1e999",
        "1" + "0" * 60,
        '"\\ud800\\u0000"',
        "[" * 2000 + "]" * 2000,
        '{"a":1,"a":2}',
    ]
    values += ["null", '"{"', json.dumps("long " * 200_000)]
    templates = ['{"id": 1, "name": "weather", "arguments": %s}', '{"id": %s}', "%s"]
    templates += [
        '{"id": 1, "depends_on": %s}',
        '{"id": 1, "name": %s}',
        '{"id": 1, "content": %s}',
    ]
    cases = list(product(["tool_call", "tool_result"], templates, values))
    rows = [
        (i, 0, role, template % value)
        for i, (role, template, value) in enumerate(cases)
    ]
    chats = format_chats(make_df(spark, rows, CHAT_LOG_SCHEMA), TOOLS).collect()
    parsed = [json.loads(chat.json, parse_constant=pytest.fail) for chat in chats]
    assert [len(payload["messages"]) for payload in parsed] == [1] * len(cases)


def test_empty_log_returns_no_rows(spark):
    assert format_chats(make_df(spark, [], CHAT_LOG_SCHEMA), TOOLS).collect() == []


def test_validates_each_json_schema_keyword(spark):
    cases = {
        '{"city": "Oslo", "unit": null, "hours": [1, 2.5]}': [],
        '{"city": "x", "days": 0}': [
            "w.city: pattern",
            "w.city: minLength",
            "w.days: minimum",
        ],
        '{"city": 12, "days": 1.5, "unit": "K"}': [
            "w.city: type",
            "w.days: type",
            "w.unit: enum",
        ],
        '{"city": "Oslo", "hours": [1, "2", null]}': [
            "w.hours: maxItems",
            "w.hours[]: type",
        ],
        '{"city": null, "days": "3"}': ["w.city: type", "w.days: type"],
        '{"town": "Oslo"}': ["w: required city", "w: additionalProperties"],
        "[1]": ["w: type"],
    }
    df = make_df(spark, zip(cases), "text string")
    violations_df = df.select(
        "text", find_violations(F.parse_json("text"), WEATHER_TOOL_SCHEMA, "w")
    )
    assert dict(violations_df.collect()) == cases
    with pytest.raises(ValueError, match="oneOf"):
        find_violations(F.parse_json("text"), {"oneOf": []}, "w")
