"""The dual-tree search against scoring every pair; texts are made up for the test."""

import math
import random
import re
from collections import Counter

import numpy as np

from quarry.llm import lexical_trees
from quarry.llm.lexical_trees import Best, MaximaTree, ranked_documents, search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(docs, items, k):
    held = {i: Counter(terms(t)) for i, t in docs if terms(t)}
    count, total = len(held), sum(c.total() for c in held.values())
    found = {}
    for item, text in items:
        scores = []
        for i, c in held.items():
            m, score = 75 + 25 * c.total() * count // total, 0
            for t in terms(text):
                w = math.floor(1000 * math.log((2 * count + 2) / (2 * sum(t in h for h in held.values()) + 1)))
                score += w * (10 ** 9 * c[t] // (1000 * c[t] + 12 * m))
            scores += [(-score, i)] * (score > 0)
        found |= {(item, n): (i, -s) for n, (s, i) in enumerate(sorted(scores)[:k], 1)}
    return found


def test_every_pair(spark, monkeypatch):
    rng = random.Random(3)
    words = ["Wort", "häuser", "a1", "ÉTÉ", "x", "été", "B-side", "9", "日本", "end."] + [f"w{i}" for i in range(40)]
    text = lambda n: " ".join(rng.choices(words, [1 / (i + 1) for i in range(50)], k=n))
    docs = [(i, text(rng.randint(1, 60))) for i in range(300)] + [(900, None), (901, ""), (902, "?!"), (903, "x " * 50_000)]
    docs += [(i, docs[5][1]) for i in range(400, 440)]
    items = [(i, text(rng.randint(1, 12))) for i in range(30)] + [(50, None), (51, " "), (52, "nowhere"), (53, "x " * 3000)]
    d = spark.createDataFrame([(*r, 1) for r in docs], "doc_id long, text string, item_id int").repartition(3)
    i = spark.createDataFrame([*items, items[0]], "item_id long, text string")
    want = brute(docs, items, 7)
    for group_words, cells in ((30_000, 4_000_000), (150, 8000)):
        monkeypatch.setattr(lexical_trees, "GROUP_WORDS", group_words)
        monkeypatch.setattr(lexical_trees, "CELLS", cells)
        assert {(r.item_id, r["rank"]): (r.doc_id, r.score) for r in ranked_documents(d, i, 7).collect()} == want
    assert ranked_documents(d.limit(0), i).collect() == ranked_documents(d, i.limit(0)).collect() == []


def test_bounds_leave_pairs_out():
    rng = np.random.default_rng(2)
    topic = np.kron(np.eye(4), np.ones((64, 16)))
    docs, items = topic * rng.integers(1, 9, topic.shape), topic[::8] * rng.integers(1, 9, (32, 64))
    best = Best(32, 3)
    scored = search(MaximaTree(items, np.arange(32), 4), MaximaTree(docs, np.arange(256), 8), np.arange(256), best)
    assert scored <= 32 * 256 // 3
    assert [b.tolist() for b in best.scores] == np.sort(items @ docs.T)[:, :-4:-1].astype(int).tolist()
