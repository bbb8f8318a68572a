"""Tests for linking, ordering, validating and serialising tool calls. All chat turns are synthetic."""

import json
import random
import re
from unittest import mock

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.plans import get_shuffle_columns
from tests.llm.samples import add_conflicting_columns
from tests.rows import create_df, collect_tuples
from trackframe.llm.kernels import json_values
from trackframe.llm.kernels.messages import TurnParser, iter_violations
from trackframe.llm.tool_calls import link_tool_calls, render_conversations

TOOLS = {
    "count": {
        "type": "object",
        "properties": {
            "site": {"type": "string"},
            "days": {"type": "integer", "minimum": 1},
        },
        "required": ["site"],
        "additionalProperties": False,
    }
}


def call(call_id: str, name: str = "count", **arguments) -> str:
    body = {"name": name, "id": call_id, "arguments": arguments or {"site": "park"}}
    return f"<tool_call>{json.dumps(body, indent=1)}</tool_call>"


def result(call_id: str, content=1) -> str:
    return f"<tool_response>{json.dumps({'id': call_id, 'content': content})}</tool_response>"


def run_link_tool_calls(spark, rows):
    return link_tool_calls(
        add_conflicting_columns(
            create_df(spark, "conv_id long, turn long, role string, text string", rows)
        ),
        TOOLS,
    )


def test_calls_are_ordered_after_their_dependencies(spark):
    turns = [
        ("tool", result("b", {"z": 2.0, "a": "é\n"})),
        ("user", "How many?"),
        (
            "assistant",
            "Let me look. "
            + call("c", site={"$result": "a"})
            + call("a")
            + call("b", site="x", days=2.0),
        ),
        ("assistant", "Three."),
        ("tool", result("c", 3) + result("a")),
    ]
    messages_df = run_link_tool_calls(
        spark, [(7, i, *turn) for i, turn in enumerate(turns)]
    )
    expected = [
        '{"content":"How many?","role":"user"}',
        '{"content":"Let me look.","role":"assistant","tool_calls":['
        '{"function":{"arguments":{"site":"park"},"name":"count"},"id":"a","type":"function"},'
        '{"function":{"arguments":{"days":2,"site":"x"},"name":"count"},"id":"b","type":"function"}]}',
        '{"content":1,"role":"tool","tool_call_id":"a"}',
        '{"content":{"a":"é\\n","z":2},"role":"tool","tool_call_id":"b"}',
        '{"content":"","role":"assistant","tool_calls":['
        '{"function":{"arguments":{"site":{"$result":"a"}},"name":"count"},"id":"c","type":"function"}]}',
        '{"content":3,"role":"tool","tool_call_id":"c"}',
        '{"content":"Three.","role":"assistant"}',
    ]
    assert collect_tuples(messages_df, "position", "message") == list(
        enumerate(expected)
    )
    assert collect_tuples(render_conversations(messages_df)) == [
        (7, 0, f'{{"messages":[{",".join(expected)}]}}', True)
    ]


def test_reports_problems_without_dropping_messages(spark):
    rows = [
        (1, 0, "assistant", call("a", "fly") + call("b", days=0)),
        (1, 1, "tool", result("a")),
        (2, 0, "tool", result("a")),
        (3, 0, "assistant", call("a")),
        (3, 1, "assistant", call("a")),
        (3, 2, "tool", result("a") + result("a", 2)),
        (
            4,
            0,
            "assistant",
            call("a", site={"$result": "b"}) + call("b", site={"$result": "a"}),
        ),
        (4, 1, "tool", result("a") + result("b")),
        (
            5,
            0,
            "assistant",
            '<tool_call>{"id": "a", "name": "count", "arguments": NaN}</tool_call>',
        ),
        (5, 1, "assistant", "<tool_call>" + "[" * 100_000 + "</tool_call>"),
        (5, 2, "tool", result("a", "\ud800")),
    ]
    assert collect_tuples(
        run_link_tool_calls(spark, rows), "conv_id", "position", "problems"
    ) == [
        (
            1,
            0,
            [
                "invalid_arguments: b $ required",
                "invalid_arguments: b $.days minimum",
                "unanswered_call: b",
                "unknown_tool: a",
            ],
        ),
        (1, 1, []),
        (2, 0, ["orphan_result: a"]),
        (3, 0, []),
        (3, 1, []),
        (3, 2, ["duplicate_call: a"]),
        (3, 3, ["duplicate_result: a"]),
        (4, 0, ["unmet_need: a", "unmet_need: b"]),
        (4, 1, []),
        (4, 2, []),
        (5, 0, ["malformed_call"]),
        (5, 1, ["malformed_call"]),
        (5, 2, ["malformed_result"]),
    ]


@pytest.mark.parametrize("depth", [100, 500, 30_000])
def test_links_deeply_nested_values(spark, depth):
    nested = '{"a":[' * depth + '{"$result":"a"}' + "]}" * depth
    turns = [
        ("assistant", call("b", "store", data=0).replace("0", nested) + call("a")),
        ("tool", result("a", 0).replace("0", nested) + result("b")),
    ]
    messages_df = run_link_tool_calls(
        spark, [(1, i, *turn) for i, turn in enumerate(turns)]
    )
    actual = collect_tuples(messages_df, "position", "problems", "message")
    assert [problems for _, problems, _ in actual] == [[], [], ["unknown_tool: b"], []]
    assert actual[1][2] == f'{{"content":{nested},"role":"tool","tool_call_id":"a"}}'


JSON_VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(-1e9, 1e9)
    | st.text('a\\"]},é\n'),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.text('ab:"'), children, max_size=3),
)


@given(
    JSON_VALUES,
    st.sampled_from([None, 1]),
    st.integers(0, 60),
    st.sampled_from(["", ",", "]", "}", ":", "1"]),
)
def test_deep_json_round_trip_matches_standard_library(
    value, indent, offset, replacement
):
    def try_round_trip(read, write, text: str) -> str | None:
        try:
            return write(read(text, 0)[0])
        except ValueError:
            return None

    reader = json_values.JsonReader()
    text = json.dumps(value, indent=indent, ensure_ascii=False)
    for payload in (text, text[:offset] + replacement + text[offset + 1 :]):
        actual = try_round_trip(
            reader._read_deep, json_values._serialize_deeply_nested, payload
        )
        assert actual == try_round_trip(reader.read, json_values.canonical, payload)


def test_linking_handles_tags_in_strings_and_after_malformed_call(spark):
    quoted = f"see <tool_call> and </tool_call>, or {call('z')}"
    turns = [
        ("assistant", "<tool_call>{" + call("a", site=quoted)),
        ("tool", result("a", result("z"))),
    ]
    messages_df = run_link_tool_calls(
        spark, [(1, i, *turn) for i, turn in enumerate(turns)]
    )
    actual = collect_tuples(messages_df, "position", "problems", "message")
    assert [problems for _, problems, _ in actual] == [["malformed_call"], []]
    request, response = (json.loads(message) for *_, message in actual)
    assert request["tool_calls"][0]["function"]["arguments"] == {
        "site": quoted
    } and response["content"] == result("z")


def test_parses_each_call_once_for_message_and_mentions():
    reader_cls = json_values.JsonReader
    with mock.patch.object(
        reader_cls, "read", autospec=True, side_effect=reader_cls.read
    ) as read_spy:
        messages = TurnParser(TOOLS).messages(
            "assistant", call("b", site={"$result": "a"}) + call("a")
        )
    assert [mentions for *_, mentions in messages] == [
        [("call", "a", 0)],
        [("call", "b", 0), ("need", "a", 0)],
    ]
    assert read_spy.call_count == 2


def reference_link_tool_calls(turns: list[tuple[str, list[tuple]]]) -> list[tuple]:
    """Return (turn, call IDs, problems) for each message in order, given turns of (call ID, dependency) pairs."""
    entries = []
    for turn, (role, items) in enumerate(turns):
        while items:
            ready = (
                items[:1]
                if role == "tool"
                else [item for item in items if item[1] not in dict(items)] or items
            )
            entries.append((turn, role, ready))
            items = [item for item in items if item not in ready]
    call_index, result_index = (
        {
            call_id: i
            for i, (_, role, items) in reversed(list(enumerate(entries)))
            if role == target_role
            for call_id, _ in items
        }
        for target_role in ("assistant", "tool")
    )
    messages = []
    for i, (turn, role, items) in enumerate(entries):
        call_ids = [call_id for call_id, _ in items]
        if role == "assistant":
            new_ids = [call_id for call_id in call_ids if call_index[call_id] == i]
            unmet_deps = {
                dep
                for _, dep in items
                if dep and (dep not in result_index or call_index.get(dep, i) >= i)
            }
            problems = {
                "duplicate_call": {*call_ids} - {*new_ids},
                "unanswered_call": {*new_ids} - {*result_index},
                "unmet_need": unmet_deps,
            }
            messages.append(
                (
                    turn,
                    call_ids,
                    sorted(
                        f"{code}: {call_id}"
                        for code in problems
                        for call_id in problems[code]
                    ),
                )
            )
            messages += [
                (entries[result_index[call_id]][0], [call_id], [])
                for call_id in new_ids
                if call_id in result_index
            ]
        elif call_ids[0] not in call_index or result_index[call_ids[0]] != i:
            messages.append(
                (
                    turn,
                    call_ids,
                    [
                        f"{'duplicate' if call_ids[0] in call_index else 'orphan'}_result: {call_ids[0]}"
                    ],
                )
            )
    return messages


def test_random_logs_match_reference_implementation(spark):
    def render_item(role: str, call_id: str, dep: str | None) -> str:
        return (
            result(call_id)
            if role == "tool"
            else call(call_id, site={"$result": dep} if dep else "park")
        )

    rng, rows, expected = random.Random(1), [], []
    for conv_id in range(150):
        candidates = (
            [
                (call_id, rng.choice([None, None, *"abc"]))
                for call_id in rng.sample("abcdef", 3)
            ]
            for _ in range(5)
        )
        turns = [
            (rng.choice(["assistant", "tool"]), items[: rng.randint(1, 3)])
            for items in candidates
        ]
        for turn, (role, items) in enumerate(turns):
            rows.append(
                (
                    conv_id,
                    turn,
                    role,
                    "".join(render_item(role, *item) for item in items),
                )
            )
        expected += [
            (conv_id, position, *message)
            for position, message in enumerate(reference_link_tool_calls(turns))
        ]
    actual = collect_tuples(
        run_link_tool_calls(spark, rows),
        "conv_id",
        "position",
        "turn",
        "message",
        "problems",
    )
    assert [
        (*row[:3], re.findall(r'id":"(\w)"', row[3]), row[4]) for row in actual
    ] == expected


def test_handles_nulls_duplicates_and_long_texts(spark):
    long_text = "caw " * 500_000
    rows = [
        (None, 1, "tool", result("a")),
        (None, None, "assistant", call("a")),
        (1, 0, None, None),
        (1, 1, "user", long_text),
        (1, 1, "user", long_text),
        (1, 2, "user", "x"),
        (1, 2, "user", "y"),
    ]
    actual = collect_tuples(
        run_link_tool_calls(spark, rows),
        "conv_id",
        "position",
        "turn",
        "problems",
        "message",
    )
    assert [row[:4] for row in actual] == [
        (1, 0, 0, ["unknown_role"]),
        (1, 1, 1, []),
        (1, 2, 2, []),
        (1, 3, 2, []),
        (None, 0, None, []),
        (None, 1, 1, []),
    ]
    assert [json.loads(row[4])["content"] for row in actual[:2]] == ["", long_text]


def test_links_long_conversation_with_trailing_results(spark, as_if_huge):
    calls = [(1, i, "assistant", call(str(i))) for i in range(300)]
    results = [(1, 999 - i, "tool", result(str(i))) for i in range(300)]
    messages_df = run_link_tool_calls(spark, calls + results)
    expected_order = [turn for i in range(300) for turn in (i, 999 - i)]
    assert collect_tuples(messages_df, "position", "turn") == list(
        enumerate(expected_order)
    )
    parts = collect_tuples(
        render_conversations(messages_df, max_messages=256), "part", "json"
    )
    assert [len(json.loads(line)["messages"]) for _, line in parts] == [256, 256, 88]


def test_message_text_is_not_reshuffled_or_reparsed(spark, as_if_huge):
    messages_df = run_link_tool_calls(
        spark, [(1, 0, "assistant", call("a")), (1, 1, "tool", result("a"))]
    )
    assert len(messages_df.collect()) == 2
    assert get_shuffle_columns(messages_df) and not get_shuffle_columns(
        messages_df, holding="message"
    )
    assert "Python" not in messages_df._jdf.queryExecution().executedPlan().toString()


def test_deduplicates_repeated_log_across_blocks(spark, as_if_huge):
    rows = [
        (1, 0, "assistant", call("b", site={"$result": "a"}) + call("a")),
        (1, 0, "assistant", call("a", days=2)),
        (1, 1, "tool", result("b") + result("a") + result("c")),
        (None, None, "user", "Hello"),
    ]
    with mock.patch("trackframe.llm.tool_calls._MESSAGES_PER_BLOCK", 4):
        actual = collect_tuples(run_link_tool_calls(spark, 25 * rows))
    assert (
        actual == collect_tuples(run_link_tool_calls(spark, rows)) and len(actual) == 7
    )


@pytest.mark.parametrize(
    ("value", "schema", "expected"),
    [
        (True, {"type": "integer"}, ["$ type"]),
        (None, {"type": ["string", "null"]}, []),
        (1, {"enum": [True, "1"]}, ["$ enum"]),
        (
            "ab",
            {"minLength": 3, "pattern": "^b", "maximum": 0},
            ["$ minLength", "$ pattern"],
        ),
        (
            [1, "x"],
            {"items": {"type": "number"}, "maxItems": 1},
            ["$ maxItems", "$[1] type"],
        ),
        ({"site": "x", "when": 1}, TOOLS["count"], ["$.when unexpected"]),
        (5, {"anyOf": [{"type": "string"}, {"exclusiveMaximum": 5}]}, ["$ anyOf"]),
    ],
)
def test_validates_arguments_against_schema(value, schema, expected):
    assert list(iter_violations(value, schema)) == expected


def test_accepts_empty_input_and_rejects_unknown_schema_keywords(spark):
    assert run_link_tool_calls(spark, []).collect() == []
    with pytest.raises(ValueError, match="oneOf"):
        link_tool_calls(spark.range(1), {"tool": {"properties": {"a": {"oneOf": []}}}})
