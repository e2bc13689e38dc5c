"""Repairs the turn structure of conversations with the fewest edits.

A repaired conversation has the role initials ``(s?(ua)+)?``.  The cheapest way there
is found as a lightest derivation: an item says that the first ``i`` turns are dealt
with and which role stands last, and a rule joins such an item with one edit of the
next turn.  Items leave an agenda in the order of (cost, turns, edits so far).  No rule
gives less than what it is made of, so an item is final when it leaves, and the
search ends with the goal.
"""

from __future__ import annotations

from functools import lru_cache
from heapq import heappop, heappush

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import ship_package

BLANKS = " \t\n\v\f\r"
RETYPE, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3
FIRST = {"s", "u", "a"}
FINE = {"su", "ua", "au"}
#: What may follow: the start, a system turn, a user turn, an assistant turn.
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}


def faults_of(roles: list[str], texts: list[str]) -> list[str]:
    """The first fault of each turn, or an empty string."""
    seen, found = set(), []
    for turn in zip(roles, texts):
        text = turn[1].rstrip(BLANKS)
        found.append("blank" if not text else "duplicate" if turn in seen else "" if text[-1] in ".!?" else "truncated")
        seen.add(turn)
    return found


def _edits(turn: str | None) -> list[tuple[int, int, str]]:
    """Edits at one turn as (cost, turns used, letter); ``None`` is the end of the conversation.

    A turn is its role's initial, in upper case if it is cut off, or ``-`` if it must go."""
    edits = [(INSERT, 0, "I")]
    if turn is not None:
        edits.append((DELETE, 1, "D"))
        if turn != "-":
            edits += [(CUT_OFF * turn.isupper(), 1, "K"), (CUT_OFF * turn.isupper() + RETYPE, 1, "R")]
    return edits


@lru_cache(maxsize=50_000)
def lightest_repair(turns: str) -> tuple[int, str]:
    """Cost and letters (Keep, Rerole, Delete, Insert) of the cheapest repair; of equals, the ASCII-least letters."""
    agenda = [(0, 0, "", "after", 0, "")]
    agenda += [(cost, used, letter, "edit", i, letter)
               for i in range(len(turns) + 1) for cost, used, letter in _edits(turns[i] if i < len(turns) else None)]
    agenda.sort()
    final: dict[tuple[str, int], dict[str, tuple[int, int, str]]] = {}
    while True:
        cost, used, letters, kind, i, what = heappop(agenda)
        peers = final.setdefault((kind, i), {})
        if what in peers:
            continue
        peers[what] = cost, used, letters
        if kind == "after" and i == len(turns) and what in ("", "a"):
            return cost, letters
        for other, (c, n, l) in final.get(("edit" if kind == "after" else "after", i), {}).items():
            last, edit = (what, other) if kind == "after" else (other, what)
            role = last if edit == "D" else turns[i].lower() if edit == "K" else NEXT[last][-1]
            if edit == "D" or role in NEXT[last]:
                done = i + (edit != "I")
                joined = letters + l if kind == "after" else l + letters
                if role not in final.get(("after", done), {}):
                    heappush(agenda, (cost + c, used + n, joined, "after", done, role))


def repaired_turns(roles: list[str], texts: list[str], letters: str) -> list[tuple[str, str]]:
    """Role and text of every turn after the edits."""
    found, turns, last = [], zip(roles, texts), ""
    for letter in letters:
        role, text = ("", "") if letter == "I" else next(turns)
        if letter != "D":
            last = role[:1] if letter == "K" else NEXT[last][-1]
            found.append((role if letter == "K" else NAMES[last], text))
    return found


def repair(roles: list[str], texts: list[str]) -> dict:
    """Faults, edits and repaired turns of one conversation."""
    faults = faults_of(roles, texts)
    initials = [r[:1] if r[:1] in FIRST else "x" for r in roles]
    cost, letters = lightest_repair("".join(
        i if not f else i.upper() if f == "truncated" else "-" for i, f in zip(initials, faults)))
    return {"faults": faults, "illegal": sum(a[:1] + b[:1] not in FINE for a, b in zip(roles, roles[1:])),
            "cost": cost, "audit": letters, "repaired": repaired_turns(roles, texts, letters)}


SCHEMA = "faults array<string>, illegal long, cost long, audit string, repaired array<struct<role string, text string>>"


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row a conversation: its turn numbers in order, and what :func:`repair` finds.

    ``turns`` holds ``conv_id, turn, role, text``; other columns play no part.  Turns are
    taken by number, nulls first, and turns of one number by role and text.  A null role
    or text counts as one space.  A null ``conv_id`` is a conversation of its own.  A
    conversation is one record of the result, so it has to fit into memory."""
    ship_package(turns.sparkSession)
    solid = lambda c: F.coalesce(F.col(c), F.lit(" ")).alias(c)
    ordered = turns.select("conv_id", F.struct("turn", solid("role"), solid("text")).alias("t")) \
        .groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))

    @F.pandas_udf(SCHEMA)
    def mended(roles: pd.Series, texts: pd.Series) -> pd.DataFrame:
        rows = [repair(list(r), list(t)) for r, t in zip(roles, texts)]
        return pd.DataFrame(rows, columns=["faults", "illegal", "cost", "audit", "repaired"])

    return ordered.select("conv_id", F.col("t.turn").alias("turns"), mended("t.role", "t.text").alias("r")) \
        .select("conv_id", "turns", "r.*")


def repair_report(repaired: DataFrame) -> DataFrame:
    """Counts and digests of repaired conversations; ``gaps`` counts turn numbers that are missing in between."""
    numbers = F.filter(F.array_distinct("turns"), lambda t: t.isNotNull())
    gaps = F.array_max(numbers).cast("long") - F.array_min(numbers) + 1 - F.size(numbers)
    count = lambda fault: F.size(F.filter("faults", lambda f: f == fault)).cast("long").alias(fault)
    lines = F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"]))
    return repaired.select(
        "conv_id", F.coalesce(gaps, F.lit(0)).cast("long").alias("gaps"), count("blank"), count("duplicate"), count("truncated"),
        "illegal", "cost", "audit", F.sha2(F.array_join(lines, "\n"), 256).alias("repaired_sha256"))
