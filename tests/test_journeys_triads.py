"""Event chains, common paths and the triad census against plain counts; events and edges are made up for the test."""

import itertools
import random
from datetime import datetime, timedelta

from quarry.operators.event_chains import event_chains
from quarry.operators.graph import triad_census
from quarry.plans.journeys import frequent_paths

T0 = datetime(2026, 3, 1)


def test_chains_that_end_and_that_time_out(spark):
    rows = [(1, 7, 0, "a"), (2, 7, 5, "b"), (3, 7, 9, "b"), (4, 7, 9, "c"), (4, 7, 10, "c"), (5, 7, 95, "a"), (6, 8, 1, "a"), (7, 8, 1, "b"),
            (8, 8, 12, "b"), (9, None, 3, "a")]
    events = spark.createDataFrame([(i, u, T0 + timedelta(seconds=s), k) for i, u, s, k in rows],
                                   "event_id long, user_id long, ts timestamp, event_type string")
    got = sorted((r.user_id, r.event_ids, r.outcome) for r in event_chains(events, ["a", "b", "c"], 10).collect())
    assert got == [(7, [1, 2, 4], "complete"), (7, [1, 2, 4], "complete"), (7, [1, 3, 4], "complete"), (7, [5], "open"), (8, [6], "timed_out")]
    assert event_chains(events.limit(0), ["a", "b"], 10).collect() == []


def test_common_paths(spark):
    rng = random.Random(1)
    journeys = [[rng.choice("xyz") for _ in range(rng.randint(1, 5))] for _ in range(60)] + [list("xyzxyzxyzxyz")] * 2
    inside = lambda path, steps: all(s in it for it in [iter(steps)] for s in path)
    want = {}
    for size in range(1, 13):
        found = {p: sum(inside(p, j) for j in journeys) for p in set(itertools.chain.from_iterable(
            itertools.combinations(j, size) for j in map(tuple, journeys)))}
        want |= {p: n for p, n in found.items() if n >= 13}
    df = spark.createDataFrame([(j,) for j in journeys], "steps array<string>")
    assert {tuple(r.path): r.n_journeys for r in frequent_paths(df, 20).collect()} == want and len(want) > 3


def shape(three, edges):
    """The shape's name by trying every assignment of the three vertices to a, b and c."""
    named = {"003": "", "012": "ab", "102": "ab ba", "021D": "ba bc", "021U": "ab cb", "021C": "ab bc", "111D": "ab ba cb", "111U": "ab ba bc",
             "030T": "ab cb ac", "030C": "ab bc ca", "201": "ab ba bc cb", "120D": "ba bc ac ca", "120U": "ab cb ac ca", "120C": "ab bc ac ca",
             "210": "ab bc cb ac ca", "300": "ab ba bc cb ac ca"}
    inner = {(x, y) for x, y in edges if x in three and y in three}
    for order in itertools.permutations(three):
        at = dict(zip("abc", order))
        for name, links in named.items():
            if {(at[x], at[y]) for x, y in links.split()} == inner:
                return name


def test_every_triad(spark):
    rng = random.Random(2)
    names = [f"v{i}" for i in range(14)]
    edges = [(a, b) for a, b in itertools.permutations(names[:12], 2) if rng.random() < 0.35]
    v = spark.createDataFrame([(n,) for n in names], "id string")
    found = [shape(three, edges) for three in itertools.combinations(names, 3)]
    got = {r.triad: r.n for r in triad_census(v, spark.createDataFrame(edges, "src string, dst string")).collect()}
    assert len(got) == 16 and all(got[t] == found.count(t) for t in got) and len(set(found)) == 16
    assert {r.triad: r.n for r in triad_census(v, spark.createDataFrame([], "src string, dst string")).collect()}["003"] == len(found)
