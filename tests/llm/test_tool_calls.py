"""Linking tool calls; the conversations are made up."""

from __future__ import annotations

import json
import random

from emporium.llm import tool_calls
from emporium.llm.tool_calls import link_tool_calls

CALLS = "conv_id long, call_id string, tool string, arguments string, needs array<string>, content string"


def test_links_orders_and_validates(spark):
    calls = [
        (1, "a", "add", '{"y": 2, "x": 1.50}', None, ""),
        (1, "a", "add", '{"y": 2, "x": 1.50}', None, ""),
        (1, "b", "add", '{"x": 1}', ["a"], ""),
        (1, "c", "add", '{"x": 1, "y": "2"}', ["b", "a", "gone"], ""),
        (1, "d", "add", "{broken", [], ""),
        (1, "e", "add", '{"x": 1, "y": 2}', ["f"], ""),
        (1, "f", "none", '{"x": 1, "y": 2}', ["e"], ""),
        (2, "a", "add", '{"x": 1, "y": 2, "z": 3}', None, ""),
        (None, "a", "add", "{}", None, ""),
    ]
    results = [(1, "a", "3.5"), (1, "c", None), (1, "x", "lost"), (1, None, "")]
    tools = [("add", "x", "number", True), ("add", "y", "number", True)]
    rows = link_tool_calls(
        spark.createDataFrame(calls, CALLS),
        spark.createDataFrame(results, "conv_id long, call_id string, content string"),
        spark.createDataFrame(tools, "tool string, field string, kind string, required boolean"),
    ).collect()
    got = {(r["conv_id"], r["call_id"]): (r["step"], r["valid"], r["status"]) for r in rows}
    assert len(rows) == len(got) and got == {
        (1, "a"): (0, True, "linked"),
        (1, "b"): (1, False, "no result"),
        (1, "c"): (2, False, "linked"),
        (1, "d"): (0, False, "no result"),
        (1, "e"): (None, True, "circular"),
        (1, "f"): (None, False, "circular"),
        (1, "x"): (None, False, "no call"),
        (2, "a"): (0, False, "no result"),
    }
    text = {(r["conv_id"], r["call_id"]): r["message"] for r in rows}
    assert text[1, "a"] == '{"arguments":{"x":1.5,"y":2},"id":"a","result":"3.5","tool":"add"}'
    assert json.loads(text[1, "d"])["arguments"] == "{broken"


def _link(spark, needs):
    """Steps of calls given as {call: calls it needs}, by conversation."""
    calls = [(c, i, "t", "{}", n) for (c, i), n in needs.items()]
    frame = spark.createDataFrame(calls, "conv_id long, call_id string, tool string, arguments string, needs array<string>")
    results = spark.createDataFrame([], "conv_id long, call_id string, content string")
    tools = spark.createDataFrame([], "tool string, field string, kind string, required boolean")
    return {(r["conv_id"], r["call_id"]): r["step"] for r in link_tool_calls(frame, results, tools).collect()}


def test_a_long_chain_takes_few_rounds(spark, monkeypatch):
    rounds, write = [], tool_calls.stored
    monkeypatch.setattr(tool_calls, "stored", lambda df, label: rounds.append(label) or write(df, label))
    steps = _link(spark, {(1, str(i)): [str(i - 1)] if i else [] for i in range(200)})
    assert steps == {(1, str(i)): i for i in range(200)} and len(rounds) < 20


def test_steps_equal_the_longest_ways_back(spark):
    rng = random.Random(5)
    needs = {(c, str(i)): [str(j) for j in rng.sample(range(15), rng.choice([0, 1, 1, 1, 2, 3])) if c % 3 == 0 or j < i] for c in range(12) for i in range(15)}

    def step(call, path=()):
        if call in path:
            return None
        before = [step((call[0], n), (*path, call)) for n in needs[call]]
        return None if None in before else max(before, default=-1) + 1

    assert _link(spark, needs) == {call: step(call) for call in needs}


def test_no_calls(spark):
    assert _link(spark, {}) == {}
