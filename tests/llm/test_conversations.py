"""Conversation repair against a plain version. All chat turns are made up for the test."""

import random

import pytest
from plain_conversations import report

from tickwise.llm import conversations

SCHEMA = "conv_id long, turn int, role string, text string"


def invented(seed, n):
    rng = random.Random(seed)
    texts = ["Hello there.", "Yes!", "No", " ", "", "What now?", "One more thing", "Fine. \n"]
    roles = ["user", "assistant"] * 4 + ["system", "tool", ""]
    clean = rng.random() < 0.5
    return [
        (turn, ["user", "assistant"][turn % 2] if clean and rng.random() < 0.9 else rng.choice(roles), f"{i}. {rng.choice(texts)}" if clean else rng.choice(texts))
        for i, turn in enumerate(sorted(rng.sample(range(2 * n + 1), n)))
    ]


@pytest.mark.parametrize("chunk", [3, 4096], ids=["many chunks", "one chunk"])
def test_repairs_equal_the_plain_version(spark, monkeypatch, chunk):
    monkeypatch.setattr(conversations, "CHUNK", chunk)
    held = {i: invented(i, i % 14) for i in range(120) if i % 14}
    held[500] = [(None, "user", "First."), (3, "assistant", "Second."), (3, "assistant", "Second."), (9, "user", "Third.")]
    rows = [(conv, *turn) for conv, turns in held.items() for turn in turns]
    random.Random(0).shuffle(rows)
    table = spark.createDataFrame(rows, SCHEMA)
    found = {r.conv_id: list(r)[1:] for r in conversations.repair_report(table).collect()}
    want = {conv: report(turns) for conv, turns in held.items()}
    assert found == {conv: w[0] for conv, w in want.items()}
    turns = {}
    for r in sorted(conversations.repaired(table).collect(), key=lambda r: (r.conv_id, r.turn)):
        turns.setdefault(r.conv_id, []).append((r.role, r.text))
    assert turns == {conv: list(w[1]) for conv, w in want.items() if w[1]}


def test_odd_rows(spark):
    table = spark.createDataFrame([(None, None, None, None), (1, None, "user", None), (1, None, None, "Text.")], SCHEMA)
    found = {r.conv_id: r for r in conversations.repair_report(table).collect()}
    assert set(found) == {None, 1} and found[None].audit == "D" and found[1].gaps == 0
    assert conversations.repair_report(table.limit(0)).count() == 0
    assert len(conversations._tables()[2]) < 200
