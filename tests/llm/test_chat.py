"""Conversation layouts with fields that no turn is made of."""

from __future__ import annotations

import json
from hashlib import sha256

import pytest

from pagegraph.llm import chat

# Made-up turns.
RECORDS = [
    ({"role": "user", "text": "q"}, [("user", "q")]),
    ({"messages": [{"role": "user", "content": "q", "name": "n"}, {"role": "assistant", "content": "a"}]}, [("user", "q"), ("assistant", "a")]),
    ({"conversations": [{"from": "human", "value": "q", "weight": 1}, {"from": "gpt", "value": "a"}]}, [("user", "q"), ("assistant", "a")]),
    ({"prompt": "q", "completion": "a"}, [("user", "q"), ("assistant", "a")]),
    ({"prompt": "q", "response": "a"}, [("user", "q"), ("assistant", "a")]),
    ({"instruction": "q", "output": "a"}, [("user", "q"), ("assistant", "a")]),
    ({"instruction": "q", "input": "i", "output": "a"}, [("user", "q\n\ni"), ("assistant", "a")]),
]


@pytest.mark.parametrize("record, turns", RECORDS)
def test_further_fields_do_not_matter(record, turns):
    assert chat.canonical_turns(json.dumps(record | {"id": 7, "meta": {"tags": ["x"]}})) == turns
    assert chat.canonical_turns(json.dumps({"text": "whole"} | record)) == turns


def test_records_without_a_whole_layout_are_unknown():
    assert chat.canonical_turns('{"id": 7}') is None and chat.canonical_turns('{"prompt": "q", "id": 7}') is None


def test_turns_of_every_layout_read_back_in_order(spark):
    """Also where texts sort the other way round, and where several records share a turn."""
    talks = {1: ("hi", "yo"), 2: ("b", "a"), 3: ("<|im_end|>", "")}
    layouts = [
        lambda q, a: {"messages": [{"role": "user", "content": q}, {"role": "assistant", "content": a}]},
        lambda q, a: {"conversations": [{"from": "human", "value": q}, {"from": "gpt", "value": a}]},
        lambda q, a: {"prompt": q, "completion": a},
        lambda q, a: {"prompt": q, "response": a},
        lambda q, a: {"instruction": q, "output": a},
    ]
    rows = [(100 * n + c, 0, json.dumps(layout(*said))) for n, layout in enumerate(layouts) for c, said in talks.items()]
    rows += [(999, 1, json.dumps(layouts[0]("q", "a")))] * 2
    found = {r.conv_id: r for r in chat.conversation_digests(chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, record string"))).collect()}
    digest = lambda said: sha256("".join(f"{role}\n{text}\n" for role, text in zip(("user", "assistant") * 2, said)).encode()).hexdigest()
    assert {c: r.turns_sha256 for c, r in found.items()} == {100 * n + c: digest(said) for n in range(5) for c, said in talks.items()} | {999: digest(("q", "a") * 2)}
    assert {c: r.loss_sha256 for c, r in found.items()} == {100 * n + c: sha256(said[1].encode()).hexdigest() for n in range(5) for c, said in talks.items()} | {999: sha256(b"aa").hexdigest()}
