"""Linking tool calls. The calls and results are made up for the tests."""

from __future__ import annotations

import random

from cardon.llm.tool_calls import link_tool_calls, parse_arguments, violations

SCHEMAS = {"add": {"required": ["a"], "additionalProperties": False,
                   "properties": {"a": {"type": "integer"}, "how": {"type": "string", "enum": ["x"]}}}}
CALLS = "conv_id long, turn long, call_id string, name string, arguments string, after string"


def linked(spark, calls, results):
    rows = link_tool_calls(spark.createDataFrame(calls, CALLS),
                           spark.createDataFrame(results, "conv_id long, call_id string, content string"), SCHEMAS)
    return {(r["conv_id"], r["call_id"]): r for r in rows.collect() if r["status"] != "repeated_id"}


def test_every_status(spark):
    good = '{"how": "x", "a": 1}'
    got = linked(spark, [
        (1, 5, "c", "add", good, "b"), (1, 3, "b", "add", good, "a"), (1, 1, "a", "add", good, None), (1, 1, "a", "add", good, None),
        (1, 7, "d", "other", good, "missing"), (1, 8, "e", "add", "{", None), (1, 9, "f", "add", good, None),
        (2, 1, "p", "add", good, "q"), (2, 2, "q", "add", good, "p"), (None, 1, "a", "add", good, None), (1, 2, None, "add", good, None)],
        [(1, x, f"got {x}") for x in "abcde"] + [(1, "a", "later"), (None, "a", None), (2, "p", "r"), (1, None, "x")])
    assert {k: r["status"] for k, r in got.items()} == {
        (1, "a"): "linked", (1, "b"): "linked", (1, "c"): "linked", (1, "d"): "unknown_tool", (1, "e"): "invalid_arguments",
        (1, "f"): "no_result", (2, "p"): "circular", (2, "q"): "circular", (None, "a"): "linked", (1, None): "no_id"}
    assert [got[1, x]["step"] for x in "abcdef"] == [0, 1, 2, 0, 0, 0] and got[1, "a"]["n_rows"] == 2
    assert got[1, "a"]["message"] == '{"call":{"arguments":{"a":1,"how":"x"},"id":"a","name":"add"},"result":"got a"}'


def test_long_chain_is_ordered(spark):
    calls = [(1, 200 - i, f"c{i}", "add", '{"a": 1}', f"c{i - 1}" if i else None) for i in range(100)]
    got = linked(spark, calls, [(1, "c1", "x")])
    assert all(got[1, f"c{i}"]["step"] == i for i in range(100))
    assert linked(spark, calls[:0], [(1, "c1", "x")]) == {}


def test_schema_rules():
    schema = SCHEMAS["add"]
    assert violations({"a": 1}, schema) == []
    assert violations({"how": "y", "b": 2}, schema) == ["missing a", "unknown b", "how is not allowed"]
    assert violations({"a": True}, schema) == ["a is no integer"]
    assert parse_arguments('{"a": NaN}') is None and parse_arguments("[1]") is None and parse_arguments(None) is None


def test_no_call_under_a_shared_identifier_is_lost(spark):
    """Two different calls and two different results with one identifier: one pair is linked, the others stand alone."""
    rows = link_tool_calls(
        spark.createDataFrame([(1, 1, "a", "add", '{"a": 1}', None), (1, 1, "a", "add", '{"a": 2}', None), (1, 4, "b", "add", '{"a": 3}', "a")], CALLS),
        spark.createDataFrame([(1, "a", "x"), (1, "a", "y"), (1, "a", "y"), (2, "a", "z")], "conv_id long, call_id string, content string"), SCHEMAS)
    assert sorted((r["call_id"], r["status"], r["message"]) for r in rows.collect() if r["call_id"] == "a") == [
        ("a", "linked", '{"call":{"arguments":{"a":1},"id":"a","name":"add"},"result":"x"}'),
        ("a", "repeated_id", '{"call":{"arguments":"{\\"a\\": 2}","id":"a","name":"add"}}'), ("a", "repeated_id", '{"result":"y"}')]
    assert rows.count() == 4


def test_odd_json_never_fails(spark):
    """Lone surrogates, numbers beyond any float, very long and deeply nested arguments."""
    schemas = {"put": {"properties": {"v": {"type": ["integer", "null", "string", "object"], "properties": {"w": {"type": "array", "items": {"type": "integer"}}}}}}}
    values = ['"\\ud800"', "1e999", "null", "1.5", '"' + "y" * 300_000 + '"', '{"w": [1, "2"]}', '{"w": [1, 2]}', "[" * 100_000]
    calls = [(1, i, str(i), "put", f'{{"v": {v}}}', None) for i, v in enumerate(values)]
    rows = link_tool_calls(spark.createDataFrame(calls, CALLS), spark.createDataFrame([(1, str(i), "r") for i in range(9)], "conv_id long, call_id string, content string"), schemas)
    got = {int(r["call_id"]): r for r in rows.collect()}
    assert [got[i]["status"] == "linked" for i in range(8)] == [True, False, True, False, True, False, True, False]
    assert '{"v":"\\ud800"}' in got[0]["message"] and got[5]["violations"] == ["v.w[1] is no integer"]


def test_links_equal_brute_force(spark):
    """Random logs in which calls wait for each other and identifiers are missing."""
    chance = random.Random(5)
    calls = {(c, f"i{chance.randrange(12)}"): None for c in range(30) for _ in range(8)}
    calls = [(c, n, i, "add", '{"a": 1}', chance.choice([None, f"i{chance.randrange(12)}"])) for n, (c, i) in enumerate(calls)]
    results = [(c, f"i{i}", f"r{c}-{i}") for c in range(30) for i in range(12) if chance.random() < 0.7]
    after, answered = {(r[0], r[2]): r[5] for r in calls}, {r[:2] for r in results}

    def step(key, seen=()):
        before = (key[0], after[key])
        if key in seen:
            return None
        return 0 if before not in after else None if (n := step(before, (*seen, key))) is None else n + 1

    got = linked(spark, calls, results)
    assert {k: (r["step"], r["status"]) for k, r in got.items()} == {
        k: (step(k), "circular" if step(k) is None else "linked" if k in answered else "no_result") for k in after}
