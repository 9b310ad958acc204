"""Conversation repair, against a search over all edits. All turns here are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import pytest

from tradeledger.llm import conversations
from tradeledger.llm.conversations import alignments, audits, repaired

ROLES = {"s": "system", "u": "user", "a": "assistant", "o": "tool", "x": "user"}


def cheapest(turns: str) -> tuple[int, str]:
    """Tries every edit of every turn in every state: 0 nothing yet, 1 system, 2 user, 3 assistant."""
    best = {0: (0, "")}
    for turn in [*turns, None]:
        for _ in range(3):
            for state, (cost, audit) in list(best.items()):
                new = 3 if state == 2 else 2
                best[new] = min(best.get(new, (99 * len(turns) + 99, "")), (cost + 2, audit + "I"))
        if turn is None:
            return min(found for state, found in best.items() if state in (0, 3))
        after: dict[int, tuple[int, str]] = {}
        for state, (cost, audit) in best.items():
            role = "a" if state == 2 else "u"
            ways = [(state, cost + 3, "D")]
            if turn != "x":
                same, extra = turn.lower() == role, turn.isupper()
                ways.append((3 if state == 2 else 2, cost + extra + (0 if same else 2), "K" if same else "R"))
                if state == 0 and turn.lower() == "s":
                    ways.append((1, cost + extra, "K"))
            for new, price, edit in ways:
                after[new] = min(after.get(new, (price, audit + edit)), (price, audit + edit))
        best = after


def test_every_short_conversation():
    for length in range(5):
        for turns in map("".join, itertools.product("suaoxUA", repeat=length)):
            assert min(alignments(turns).values()) == cheapest(turns), turns


@pytest.mark.parametrize("block", [2, 5])
def test_blocks_give_the_same_audit(block, monkeypatch):
    monkeypatch.setattr(conversations, "_BLOCK", block)
    rng = random.Random(block)
    for _ in range(300):
        turns = "".join(rng.choice("suaoxSUA") if rng.random() < 0.4 else "ua"[k % 2] for k in range(rng.randint(0, 30)))
        out: list[tuple[str, str]] = []
        conversation = conversations._Conversation(out.extend)
        for k, turn in enumerate(turns):
            conversation.add(k, ROLES[turn.lower()], "" if turn == "x" else f"{k}" if turn.isupper() else f"{k}.", False)
        *_, cost, audit = conversation.close()
        assert (cost, audit) == cheapest(turns)
        assert re.fullmatch("(s?(ua)+)?", "".join(role[0] for role, _ in out))


ROWS = [
    (1, 0, "user", "Hi."), (1, 1, "assistant", "Yes."),
    (2, 0, "user", "One"), (2, 3, "user", "Two."), (2, 4, "assistant", "One"), (2, 5, "assistant", " \t"),
    (3, 0, "user", "Again."), (3, 1, "assistant", "Sure."), (3, 2, "user", "Again."), (3, 2, "user", "Again."),
    (4, None, None, None),
    (5, None, "user", "Late."), (5, 7, None, "Odd?"), (5, 7, "assistant", None),
    (None, 0, "assistant", "Nobody."),
]


def test_conversations_of_a_table(spark):
    data = spark.createDataFrame([(*row, "x") for row in ROWS],
                                 "conv_id long, turn long, role string, text string, audit string")
    found = {row["id"]: tuple(row)[1:] for row in audits(data).collect()}
    turns: dict[object, list[str]] = {}
    for row in repaired(data).orderBy("id", "turn").collect():
        assert row["turn"] == len(turns.setdefault(row["id"], []))
        turns[row["id"]].append(f"{row['role']}:{row['text']}")
    for id, row in found.items():
        assert row[-1] == hashlib.sha256("\n".join(turns.get(id, [])).encode()).hexdigest()
    assert {id: row[:-1] for id, row in found.items()} == {
        1: (0, 0, 0, 0, 0, 0, "KK"),
        2: (2, 1, 0, 2, 2, 7, "DKKD"),
        3: (0, 0, 2, 0, 1, 6, "KKDD"),
        4: (0, 0, 0, 0, 0, 0, ""),
        5: (0, 1, 0, 0, 2, 5, "KRD"),
        None: (0, 0, 0, 0, 0, 2, "IK"),
    }
    assert turns[2] == ["user:Two.", "assistant:One"]
    assert audits(data.where("false")).count() == 0


def test_a_long_conversation_of_one_text(spark):
    data = spark.range(4000).selectExpr("1L as conv_id", "id as turn", "if(id % 2 = 0, 'user', 'assistant') as role",
                                        "if(id < 3000, id || '.', 'Same.') as text")
    row = audits(data).first()
    assert (row["duplicate"], row["cost"], row["audit"]) == (998, 2994, "K" * 3002 + "D" * 998)
