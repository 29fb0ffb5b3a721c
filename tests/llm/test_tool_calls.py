"""Tool calls against plain Python. All calls, results and messages are made up for the tests."""

import json
import random

import pytest

from chainlake.llm import tool_calls

CALLS = "conv_id long, call_id string, turn int, name string, arguments string"
RESULTS = "conv_id long, call_id string, turn int, content string"
SCHEMAS = {"find": {"properties": {"q": {"type": ["string", "null"]}, "n": {"type": "integer"}, "any": {}}, "required": ["q"]}}


def linked(spark, calls, results=(), messages=None):
    messages = messages and spark.createDataFrame(messages, "conv_id long, turn int, role string, content string")
    return tool_calls.link(spark.createDataFrame(calls, CALLS), spark.createDataFrame(list(results), RESULTS), SCHEMAS, messages).collect()


def call(others, **more):
    return json.dumps({"q": "x", "any": [{"$result": other} for other in others], **more})


@pytest.mark.parametrize("at_once", [tool_calls.LINKS_AT_ONCE, 8])
def test_depths_equal_the_longest_chain_of_references(spark, monkeypatch, at_once):
    monkeypatch.setattr(tool_calls, "LINKS_AT_ONCE", at_once)
    rng = random.Random(4)
    refers = {(c, i): rng.sample(range(12), rng.choice([0, 1, 1, 2])) for c in range(6) for i in range(9)}

    def depth(c, i, above=()):
        """None if the call refers to itself by way of others, or to a call that does."""
        if i in above:
            return None
        below = [depth(c, j, (*above, i)) for j in refers[c, i] if (c, j) in refers]
        return None if None in below else 1 + max(below, default=-1)

    rows = linked(spark, [(c, str(i), i, "find", call(map(str, others))) for (c, i), others in refers.items()])
    assert {(r["conv_id"], int(r["call_id"])): r["depth"] for r in rows} == {key: depth(*key) for key in refers}
    assert all((r["status"] == "circular") == (r["depth"] is None) for r in rows)


def test_a_long_chain_is_ordered_at_once(spark, monkeypatch):
    monkeypatch.delattr(tool_calls, "depths_by_joins")
    rows = linked(spark, [(1, str(i), i, "find", call([str(i - 1)])) for i in range(1000)])
    assert {int(r["call_id"]): r["depth"] for r in rows} == {i: i for i in range(1000)}


def test_odd_json_has_a_status(spark):
    nested = lambda n: '{"q":"x","any":' + "[" * n + "]" * n + "}"
    cases = {
        '{"q":"\\ud800"}': "no_result",
        '{"q":null,"n":3}': "no_result",
        '{"q":"x","any":{"$result":"\\ud800"}}': "no_result",
        nested(150): "no_result",
        nested(900): "bad_arguments",
        nested(200_000): "bad_arguments",
        '{"q":"x","n":NaN}': "bad_arguments",
        '{"q":"x","any":1e999}': "bad_arguments",
        "[1]": "bad_arguments",
        "": "bad_arguments",
        None: "bad_arguments",
        '{"q":"x","n":true}': "invalid_arguments",
        '{"q":"x","other":1}': "invalid_arguments",
        '{"n":1}': "invalid_arguments",
    }
    rows = {r["call_id"]: r for r in linked(spark, [(1, str(i), i, "find", text) for i, text in enumerate(cases)])}
    assert [rows[str(i)]["status"] for i in range(len(cases))] == list(cases.values())
    assert all(json.loads(r["record"])["id"] == r["call_id"] for r in rows.values())


def test_results_messages_and_missing_ids(spark):
    calls = [(1, "a", 1, "find", call([])), (1, "a", 3, "find", call([])), (1, None, 4, "find", call([])), (None, "a", 5, "open", "{}"), (2, "b", 1, "open", "{}")]
    results = [(1, "a", 9, "later"), (1, "a", 2, "first"), (1, None, 6, "lost"), (3, "a", 1, None)]
    rows = linked(spark, calls, results, [(1, 0, "system", 'Say "hé"'), (None, None, None, None)])
    found = sorted((r["conv_id"] or 0, r["turn"] or 0, r["status"], json.loads(r["record"]).get("result")) for r in rows if r["status"] != "message")
    assert found == [(0, 5, "unknown_tool", None), (1, 1, "ok", "first"), (1, 3, "ok", "first"), (1, 4, "no_id", None), (1, 6, "no_call", "lost"), (2, 1, "unknown_tool", None), (3, 1, "no_call", None)]
    assert {r["record"] for r in rows if r["status"] == "message"} == {'{"content":"Say \\"hé\\"","role":"system"}', '{"content":null,"role":null}'}
    assert linked(spark, []) == []
