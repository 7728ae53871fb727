"""Conversation repair against a plain recursion. All messages are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from functools import cache

import pytest

from starmart.llm import conversations as c


def plain_repair(messages: list[c.Message]) -> tuple[int, str]:
    """The least (cost, letters) by trying every edit at every place, with at most two empty messages in a row."""

    @cache
    def best(place: int, last: str, inserted: int) -> tuple[int, str]:
        ways = [(0, "")] if place == len(messages) and last in ("", "a") else []
        add = lambda cost, letter, rest: ways.append((cost + rest[0], letter + rest[1]))
        turn = "a" if last == "u" else "u"
        if inserted < 2:
            add(2, "I", best(place, turn, inserted + 1))
        if place < len(messages):
            message = messages[place]
            add(3, "D", best(place + 1, last, 0))
            if not message.faulty:
                add(2 + message.truncated, "R", best(place + 1, turn, 0))
                if not message.initial:
                    add(message.truncated, "K", best(place + 1, last, 0))
                elif message.initial == turn or (message.initial, last) == ("s", ""):
                    add(message.truncated, "K", best(place + 1, message.initial, 0))
        return min(ways, default=(10**9, ""))

    return best(0, "", 0)


@pytest.mark.parametrize("stretch", [1, 3, 100])
def test_cheapest_edits_equal_plain_recursion(stretch):
    chance = random.Random(stretch)
    for _ in range(400):
        messages = [c.Message(chance.choice(["u", "u", "a", "a", "s", "x", ""]), chance.random() < 0.2, chance.random() < 0.2) for _ in range(chance.randint(0, 9))]
        messages = [m._replace(truncated=m.truncated and not m.faulty) for m in messages]
        assert c.cheapest_edits(messages, stretch) == plain_repair(messages), messages


def test_long_conversation():
    chance = random.Random(5)
    messages = [c.Message(chance.choice("ua"), chance.random() < 0.1, False) for _ in range(3000)]
    cost, edits = c.cheapest_edits(messages)
    assert len(edits.replace("I", "")) == 3000
    assert cost == sum(c.COSTS[edit] for edit in edits)


SCHEMA = "conv_id long, turn long, role string, text string, place int, audit string"
ROWS = [
    (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi!"),
    (2, 0, "user", "One."), (2, 2, "user", "Two"), (2, 3, "user", "One."), (2, 5, "assistant", " \t"),
    (3, None, None, None), (3, None, "user", None),
    (None, 4, "assistant", "Alone."),
]


def table(spark, rows):
    return spark.createDataFrame([(*row, 7, "x") for row in rows], SCHEMA).repartition(3)


def test_summaries_and_messages(spark):
    rows = table(spark, ROWS)
    plans = {r.conv_id: tuple(r)[1:] for r in c.plan_repairs(rows).collect()}
    assert plans == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (2, 1, 1, 1, 2, 9, "KRDD"),
        3: (0, 2, 0, 0, 1, 6, "DD"),
        None: (0, 0, 0, 0, 0, 2, "IK"),
    }
    repaired = {}
    for r in sorted(c.apply_repairs(rows, c.plan_repairs(rows)).collect(), key=lambda r: (r.conv_id or 0, r.place)):
        repaired.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert repaired[2] == ["user:One.", "assistant:Two"]
    assert repaired[None] == ["user:", "assistant:Alone."]
    assert 3 not in repaired
    digests = {r.conv_id: r.repaired_sha256 for r in c.repair_summaries(rows).collect()}
    assert digests == {i: hashlib.sha256("\n".join(repaired.get(i, [])).encode()).hexdigest() for i in (1, 2, 3, None)}


def test_no_conversations(spark):
    assert c.repair_summaries(table(spark, []).limit(0)).count() == 0
