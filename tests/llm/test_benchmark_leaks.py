"""Leaked windows against a word-by-word search; all texts are made up for the test."""

import random
import re

import numpy as np

from quarry.llm.benchmark_leaks import FmIndex, find_leaks, suffix_order


def plain_words(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def brute(text, items):
    words, hit, found = plain_words(text), set(), set()
    for item_id, item in items:
        w = plain_words(item)
        for at in range(max(1, len(w) - 9) if w else 0):
            window = w[at:at + 10]
            for i in range(len(words) - len(window) + 1):
                if words[i:i + len(window)] == window:
                    hit.update(range(i, i + len(window)))
                    found.update([] if item_id is None else [item_id])
    return len(words), hit, sorted(found)


def test_spans_and_items(spark):
    rng = random.Random(2)
    vocabulary = ["a", "b", "É", "x9", "the", "漢字", "İ"]
    text = lambda n: " ".join(rng.choice(vocabulary) + rng.choice(["", ",", "_-", "."]) for _ in range(n))
    items = [(i, text(rng.choice([4, 9, 10, 12, 30]))) for i in range(12)] + [(50, None), (51, "?!"), (None, text(15)), (3, text(11))]
    docs = [text(rng.randint(0, 60)) + " " + (rng.choice(items)[1] or "").upper() + "|" + text(9) for _ in range(60)]
    docs += [None, "", "a " * 50_000, items[4][1] * 3, docs[0], docs[0]]
    frame = spark.createDataFrame([(i, t, 1) for i, t in enumerate(docs)], "doc_id long, text string, n_words int")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for pass_bytes in (60, 10 ** 6):
        for r in find_leaks(frame, benchmark, pass_bytes).collect():
            n, hit, found = brute(docs[r.doc_id], items) if r.doc_id != 62 else (50_000, None, None)
            assert r.leak.n_words == n
            spans = [*zip(r.leak.starts, r.leak.ends)]
            if hit is not None:
                assert {i for a, b in spans for i in range(a, b)} == hit and r.leak["items"] == found
                kept = [w for i, w in enumerate(plain_words(docs[r.doc_id])) if i not in hit]
                assert not hit or "".join(plain_words(r.leak.kept_text)) == "".join(kept)
            assert all(b < c for (_, b), (c, _) in zip(spans, spans[1:]))


def test_no_items_and_no_documents(spark):
    frame = spark.createDataFrame([(1, "some words"), (None, None)], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert sorted((r.leak.n_words, len(r.leak.starts)) for r in find_leaks(frame, none).collect()) == [(0, 0), (2, 0)]
    assert find_leaks(frame.limit(0), none).collect() == []


def test_index_finds_every_place():
    rng = np.random.default_rng(5)
    text = rng.integers(0, 4, 500)
    assert suffix_order(text + 1).tolist() == sorted(range(500), key=lambda i: text[i:].tolist())
    index = FmIndex(text)
    for size in (1, 3, 6):
        phrases = rng.integers(1, 4, (20, size))
        lo, hi = index.search(phrases, np.full(20, size))
        for p, a, b in zip(phrases, lo, hi):
            want = [i for i in range(500 - size + 1) if (text[i:i + size] == p).all()]
            assert sorted(index.locate(np.arange(a, b)).tolist()) == want
