"""Tests for tool call linking and validation. All chat turns, tools and arguments are synthetic."""

import json
import random

import pytest
from pyspark.sql.functions import lit, parse_json

from tests.llm.corpora import with_conflicting_columns
from tests.support import evaluate, get_physical_plan
from tillhouse.llm.json_schema import violations
from tillhouse.llm.tool_calls import link_tool_calls, build_transcripts
from tillhouse.operators.frames import create_literal_df

LOG_SCHEMA = (
    "conv_id long, turn long, role string, text string, tool_calls array<struct<id: string, "
    "name: string, arguments: string, depends_on: array<string>>>, tool_call_id string"
)
STOP_SCHEMA = {
    "type": "object",
    "required": ["city"],
    "properties": {"city": {"type": "string"}},
}
TRIP_SCHEMA = {
    "type": "object",
    "required": ["stops"],
    "additionalProperties": False,
    "properties": {
        "stops": {"type": "array", "items": STOP_SCHEMA},
        "seats": {"type": ["integer", "null"], "minimum": 1, "maximum": 9},
        "fare": {"enum": ["first", 2]},
    },
}


def call(call_id, *depends_on, name="any", arguments="{}"):
    return {
        "id": call_id,
        "name": name,
        "arguments": arguments,
        "depends_on": list(depends_on),
    }


def make_tool_call_turn(conv_id, turn, *calls):
    return conv_id, turn, "assistant", None, list(calls), None


def result(conv_id, turn, call_id, text="done"):
    return conv_id, turn, "tool", text, None, call_id


def make_text_turn(conv_id, turn, text, role="user"):
    return conv_id, turn, role, text, None, None


def generate_random_calls():
    rng = random.Random(1)
    calls = [
        call(f"c{n}", *(f"c{m}" for m in range(n) if rng.random() < 0.1))
        for n in range(60)
    ]
    return rng.sample(calls, len(calls))


ARGUMENTS = '{ "stops": [{"z": null, "city": "Éstaly"}], "seats": 2.0 }'
ROWS = [
    make_text_turn(1, 0, 'Plan a "trip"\n'),
    make_tool_call_turn(
        1, 1, call("b", "a", name="trip", arguments=ARGUMENTS), call("a")
    ),
    *[result(1, 2, "b")] * 2,
    make_text_turn(1, 3, "Hurry"),
    result(1, 400, "a"),
    make_tool_call_turn(
        2, 0, call("a", "b"), call("b", "a"), call("c", "later"), call(None), None
    ),
    make_tool_call_turn(
        2, 1, call("a"), call("later", "c", name="nope"), call("d", arguments="{oops")
    ),
    make_tool_call_turn(2, 2, call("e", name="trip")),
    *(result(2, 3, call_id) for call_id in ("a", "b", "c", "later", "d", "lost", None)),
    result(2, 4, "a", "again"),
    make_tool_call_turn(3, 0, *generate_random_calls()),
    *(result(3, 1, f"c{n}") for n in range(60)),
    *(make_text_turn(4, turn, str(turn)) for turn in range(300)),
    *(make_text_turn(5, 0, str(number)) for number in range(300)),
    *(make_text_turn(6, turn, str(turn)) for turn in range(255)),
    *[make_tool_call_turn(6, 255, call("a"), call("b", "gone", "lost", None))] * 3,
    make_text_turn(6, 256, "meanwhile"),
    *(result(6, 257, call_id) for call_id in "ab"),
    (7, 0, None, None, [call("a")], None),
    make_tool_call_turn(7, 1),
    make_text_turn(None, None, None, None),
    make_text_turn(None, 1, "x" * 1_000_000),
    make_text_turn(None, 1, ""),
]


@pytest.fixture(scope="module")
def tools(spark):
    rows = [
        ("trip", json.dumps(TRIP_SCHEMA)),
        ("trip", json.dumps(TRIP_SCHEMA)),
        ("any", None),
        (None, "{}"),
    ]
    return create_literal_df(spark, rows, "name string, parameters string")


@pytest.fixture(scope="module")
def parts(spark, tools):
    log_df = with_conflicting_columns(
        create_literal_df(spark, ROWS, LOG_SCHEMA), "id", "message", "json"
    )
    transcripts_df = build_transcripts(link_tool_calls(log_df, tools))
    assert "Python" not in get_physical_plan(transcripts_df)
    return {(row.conv_id, row.part): row for row in transcripts_df.collect()}


def test_results_follow_their_calls_in_canonical_json(parts):
    trip_arguments = {"seats": 2, "stops": [{"city": "Éstaly", "z": None}]}
    calls = [
        {"id": "a", "name": "any", "arguments": {}},
        {"id": "b", "name": "trip", "arguments": trip_arguments, "depends_on": ["a"]},
    ]
    expected = [
        {"role": "user", "content": 'Plan a "trip"\n'},
        {"role": "assistant", "tool_calls": calls},
        {"role": "tool", "content": "done", "tool_call_id": "a", "name": "any"},
        {"role": "tool", "content": "done", "tool_call_id": "b", "name": "trip"},
        {"role": "user", "content": "Hurry"},
    ]
    canonical_json = json.dumps(
        expected, sort_keys=True, separators=(",", ":"), ensure_ascii=False
    )
    assert parts[1, 0] == (1, 0, 5, 2, [], canonical_json)


def test_reports_validation_errors_without_dropping_messages(parts):
    assert (parts[2, 0].n_messages, parts[2, 0].n_calls) == (11, 8)
    assert sorted(parts[2, 0].problems) == [
        "a: dependency_cycle",
        "a: duplicate_id",
        "a: duplicate_result",
        "b: dependency_cycle",
        "c: unknown_dependency",
        "d: invalid_json",
        "e: $.stops: missing",
        "e: no_result",
        "later: unknown_tool",
        "lost: orphan_result",
        "missing_id",
        "orphan_result",
    ]
    assert '"arguments":"{oops"' in parts[2, 0].json


def test_calls_and_their_results_are_in_topological_order(parts):
    assistant_message, *results = json.loads(parts[3, 0].json)
    call_ids = [tool_call["id"] for tool_call in assistant_message["tool_calls"]]
    assert [message["tool_call_id"] for message in results] == call_ids and len(
        call_ids
    ) == 60
    for index, tool_call in enumerate(assistant_message["tool_calls"]):
        assert set(tool_call.get("depends_on", [])) <= set(call_ids[:index])


def test_splits_long_conversations_and_preserves_nulls(parts):
    contents = [
        message["content"] for n in (0, 1) for message in json.loads(parts[4, n].json)
    ]
    assert contents == list(map(str, range(300)))
    assert [parts[5, n].n_messages for n in (0, 1)] == [256, 44]
    first, *rest = json.loads(parts[None, 0].json)
    assert first == {} and sorted(len(message["content"]) for message in rest) == [
        0,
        1_000_000,
    ]


def test_results_stay_with_their_calls_at_part_boundary(parts):
    first, second = parts[6, 0], parts[6, 1]
    assert (first.n_messages, first.n_calls, first.problems) == (
        258,
        2,
        ["b: unknown_dependency"],
    )
    assert [message["tool_call_id"] for message in json.loads(first.json)[-2:]] == [
        "a",
        "b",
    ]
    assert json.loads(second.json) == [{"content": "meanwhile", "role": "user"}]


def test_json_omits_null_role_and_empty_tool_calls(parts):
    calls_json = '{"tool_calls":[{"arguments":{},"id":"a","name":"any"}]}'
    assert parts[7, 0].json == f'[{calls_json},{{"role":"assistant"}}]'


def test_linking_uses_shuffled_hash_join_not_sort_merge_join(spark, tools):
    plan = get_physical_plan(
        link_tool_calls(create_literal_df(spark, ROWS[:6], LOG_SCHEMA), tools)
    )
    assert (
        "ShuffledHashJoin" in plan
        and "SortMergeJoin" not in plan
        and "Python" not in plan
    )


def test_empty_tables(spark, tools):
    assert build_transcripts(
        link_tool_calls(create_literal_df(spark, [], LOG_SCHEMA), tools.limit(0))
    ).isEmpty()


def test_validates_nested_arguments(spark):
    expected = {
        '{"stops": [], "seats": null, "fare": 2}': [],
        '{"stops": [{"city": "A", "more": 1}], "seats": 9}': [],
        '{"stops": [{"city": 1}, {}, 7]}': [
            "$.stops[0].city: wrong_type",
            "$.stops[1].city: missing",
            "$.stops[2]: wrong_type",
        ],
        '{"stops": {}, "seats": 0.5}': [
            "$.seats: below_minimum",
            "$.seats: wrong_type",
            "$.stops: wrong_type",
        ],
        '{"stops": null, "seats": 10}': [
            "$.seats: above_maximum",
            "$.stops: wrong_type",
        ],
        '{"fare": "2", "p": 1}': [
            "$.fare: not_in_enum",
            "$.p: not_allowed",
            "$.stops: missing",
        ],
        '"text"': ["$: wrong_type"],
    }

    def find_violations(json_col):
        return violations(parse_json(json_col), lit(json.dumps(TRIP_SCHEMA)))

    assert evaluate(spark, find_violations, expected) == list(expected.values())


def test_constraints_apply_only_to_matching_json_types(spark):
    schema = {
        "exclusiveMinimum": 0,
        "exclusiveMaximum": 10,
        "minLength": 2,
        "maxLength": 3,
        "minItems": 1,
        "maxItems": 2,
        "uniqueItems": True,
        "properties": {
            "unit": {"const": {"a": 1, "b": "m"}},
            "any": {"uniqueItems": False},
        },
    }
    expected = {
        "0": ["$: below_minimum"],
        "9.5": [],
        "10": ["$: above_maximum"],
        '"0"': ["$: too_short"],
        '"é\\n😀"': [],
        '"abcd"': ["$: too_long"],
        "[]": ["$: too_few_items"],
        '[1, "1"]': [],
        "[1, 2, 1.0]": ["$: repeated_items", "$: too_many_items"],
        '{"unit": {"b": "m", "a": 1.0}, "any": [1, 1]}': [],
        '{"unit": null}': ["$.unit: not_the_constant"],
        "null": [],
        "false": [],
    }

    def find_violations(json_col):
        return violations(parse_json(json_col), lit(json.dumps(schema)))

    assert evaluate(spark, find_violations, expected) == list(expected.values())
