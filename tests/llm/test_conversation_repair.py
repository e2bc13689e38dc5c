"""Cheapest repairs against trying every sequence of edits; the turns are made up for the test."""

import hashlib
import itertools
import re

import pytest

from quarry.llm.conversation_repair import lightest_repair, repair, repair_conversations, repair_report


def brute(turns: str) -> tuple[int, str]:
    """Tries every letter for every turn, with up to two inserted turns in each gap."""
    found = []
    for kept in itertools.product("KRD", repeat=len(turns)):
        if any(t == "-" and k != "D" for t, k in zip(turns, kept)):
            continue
        for added in itertools.product(range(3), repeat=len(turns) + 1):
            letters = "".join("I" * n + k for n, k in zip(added, (*kept, "")))
            slots = [[*"ua"] if x in "IR" else [""] if x == "D" else None for x in letters]
            rows = iter(turns)
            for at, x in enumerate(letters):
                turn = next(rows) if x != "I" else ""
                slots[at] = [turn.lower()] if x == "K" else slots[at]
            if any(re.fullmatch("(s?(ua)+)?", "".join(s)) for s in itertools.product(*slots)):
                cost = sum({"I": 3, "K": 0, "R": 3, "D": 4}[x] for x in letters)
                found.append((cost + 3 * sum(t.isupper() and k != "D" for t, k in zip(turns, kept)), letters))
    return min(found)


@pytest.mark.parametrize("size,kinds", [(0, "u"), (1, "uasxUAS-"), (2, "uasxUAS-"), (3, "usA-")])
def test_every_small_shape(size, kinds):
    for turns in itertools.product(kinds, repeat=size):
        assert lightest_repair("".join(turns)) == brute("".join(turns)), turns


def test_faults_and_texts():
    got = repair(["user", "user", "tool", "assistant", "user"], ["Hi.", "Hi.", " \n", "Well", "Bye!"])
    assert got["faults"] == ["", "duplicate", "blank", "truncated", ""]
    assert (got["illegal"], got["cost"], got["audit"]) == (3, 14, "KDDKKI")
    assert got["repaired"] == [("user", "Hi."), ("assistant", "Well"), ("user", "Bye!"), ("assistant", "")]
    assert repair([], []) == {"faults": [], "illegal": 0, "cost": 0, "audit": "", "repaired": []}


def test_tables(spark):
    turns = [(1, 0, "system", "Be kind.", 7), (1, 1, "user", "Why?", 7), (1, 5, "assistant", "Because.", 7), (1, 5, "assistant", "Because.", 7),
             (2, None, None, None, 7), (2, None, "user", "A" * 200_000 + ".", 7), (3, None, "user", "So.", 7), (3, 2, "assistant", "Yes.", 7),
             (None, 0, "user", "No id.", 7)]
    df = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string, audit int")
    got = {r.conv_id: r for r in repair_report(repair_conversations(df)).collect()}
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert tuple(got[1])[1:] == (3, 0, 1, 0, 1, 4, "KKKD", sha("system:Be kind.\nuser:Why?\nassistant:Because."))
    assert tuple(got[2])[1:8] == (0, 1, 0, 0, 1, 7, "DKI")
    assert got[3].cost == 0 and got[3].gaps == 0 and got[None].audit == "KI"
    assert repair_report(repair_conversations(df.limit(0))).collect() == []
