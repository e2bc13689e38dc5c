"""Text and corpus jobs checked against direct Python computations on the
smallest tables, plus the allowed-error bounds of the approximate jobs."""

import math
import re
import unicodedata
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from quarry.plans import corpus
from quarry.sources.tables import read_table


def _lower_terms(s):
    return re.findall(r"[a-z0-9_]+", s.lower())


def _body(content):
    t = content.replace("\r\n", "\n").replace("\r", "\n")
    if t.startswith("﻿"):
        t = t[1:]
    m = re.match(r"^---\n(?:.*?\n)?---(?:\n|\Z)", t, re.S)
    fm = m.group(0) if m else ""
    t = t[len(fm):] if m else t
    t = re.sub(r"<!--.*?-->", "", t, flags=re.S)
    return fm, t.strip()


@pytest.fixture(scope="module")
def manual(spark, sf001):
    return read_table(spark, sf001, "manual_pages").toPandas()


def test_corpus_ingest_against_python(spark, sf001, manual):
    got = {r["path"]: r for r in corpus.corpus_ingest(spark, sf001).collect()}
    assert len(got) == len(manual)
    for path, content in zip(manual.path, manual.content):
        fm, body = _body(content)
        r = got[path]
        assert r["body"] == body
        assert r["n_words"] == len(body.split())
        seg = path.split("/")
        if len(seg) == 5 and seg[0] == "manuals" and seg[4].endswith(".md"):
            assert (r["product"], r["version"], r["section"]) == (seg[1], seg[2], seg[3])
        if fm:
            m = re.search(r"^title:(.*)$", fm, re.M)
            if m:
                t = m.group(1).strip()
                if len(t) >= 2 and t[0] == '"' and t[-1] == '"':
                    t = t[1:-1]
                assert r["title"] == t


def test_corpus_chunk_against_python(spark, sf001, manual):
    got = {(r["path"], r["chunk_no"]): r for r in corpus.corpus_chunk(spark, sf001).collect()}
    want = {}
    for path, content in zip(manual.path, manual.content):
        words = _body(content)[1].split()
        if not words:
            continue
        i = 0
        while True:
            part = words[150 * i:150 * i + 200]
            want[(path, i)] = (150 * i, len(part), " ".join(part))
            if 150 * i + 200 >= len(words):
                break
            i += 1
    assert set(got) == set(want)
    for k, (start, n, t) in want.items():
        assert (got[k]["start_word"], got[k]["n_words"], got[k]["text"]) == (start, n, t)


def _bm25(manual, questions):
    pages = {p: _body(c)[1] for p, c in zip(manual.path, manual.content)}
    prod = {p: (p.split("/")[1] if p.startswith("manuals/") and len(p.split("/")) in (4, 5) else None)
            for p in pages}
    tf = {p: Counter(_lower_terms(b)) for p, b in pages.items()}
    n = len(pages)
    avgdl = sum(sum(c.values()) for c in tf.values()) / n
    df = Counter(t for c in tf.values() for t in c)
    out = {}
    for qid, qtext, qprod in questions:
        terms = set(_lower_terms(qtext))
        scores = []
        for p, c in tf.items():
            if qprod is not None and prod[p] != qprod:
                continue
            dl = sum(c.values())
            s = 0.0
            for t in terms:
                if c[t]:
                    idf = math.log(1 + (n - df[t] + 0.5) / (df[t] + 0.5))
                    s += idf * c[t] * 2.2 / (c[t] + 1.2 * (0.25 + 0.75 * dl / avgdl))
            if s > 0:
                scores.append((-s, p))
        scores.sort()
        for rank, (s, p) in enumerate(scores[:10], 1):
            out[(qid, rank)] = (p, -s)
    return out


def test_corpus_search_against_python(spark, sf001, manual):
    q = read_table(spark, sf001, "questions").toPandas()
    want = _bm25(manual, list(zip(q.question_id, q.text, q["product"].where(q["product"].notna(), None))))
    got = {(r["question_id"], r["rank"]): (r["path"], r["score"]) for r in corpus.corpus_search(spark, sf001).collect()}
    assert set(got) == set(want)
    for k in want:
        assert got[k][0] == want[k][0]
        assert abs(got[k][1] - want[k][1]) < 1e-9 * max(1, want[k][1])
    ev = corpus.search_evaluate(spark, sf001).collect()
    assert all(r["ndcg10"] is None or 0 <= r["ndcg10"] <= 1 + 1e-12 for r in ev)


def test_near_duplicates_recall(spark, sf001, manual):
    sh = {}
    for p, c in zip(manual.path, manual.content):
        t = _lower_terms(_body(c)[1])
        if t:
            sh[p] = {" ".join(t[i:i + 5]) for i in range(max(len(t) - 5, 0) + 1)}
    want = set()
    ps = sorted(sh)
    for i, a in enumerate(ps):
        for b in ps[i + 1:]:
            j = len(sh[a] & sh[b]) / len(sh[a] | sh[b])
            if j >= 0.8:
                want.add((a, b))
    got = {(r["path_a"], r["path_b"]): r["jaccard"] for r in corpus.near_duplicate_pages(spark, sf001).collect()}
    assert set(got) <= want
    assert len(set(got) & want) >= 0.95 * len(want)
    for (a, b), j in got.items():
        assert abs(j - len(sh[a] & sh[b]) / len(sh[a] | sh[b])) < 1e-12


def test_page_tf_idf_against_python(spark, sf001, manual):
    tf = {p: Counter(_lower_terms(_body(c)[1])) for p, c in zip(manual.path, manual.content)}
    n = len(tf)
    df = Counter(t for c in tf.values() for t in c)
    got = {(r["path"], r["term"]): r["tfidf"] for r in corpus.page_tf_idf(spark, sf001).collect()}
    want = {(p, t): k * math.log((n + 1) / (df[t] + 1)) for p, c in tf.items() for t, k in c.items() if df[t] >= 2}
    assert set(got) == set(want)
    assert all(abs(got[k] - want[k]) < 1e-9 for k in want)


def test_question_dedup_against_python(spark, sf001):
    q = read_table(spark, sf001, "questions").toPandas()
    groups = defaultdict(list)
    for qid, t in zip(q.question_id, q.text):
        s = re.sub(r"\s+", " ", unicodedata.normalize("NFKC", t).lower())
        s = re.sub(r"[ ?]+$", "", s).strip()
        if s:
            groups[s].append(qid)
    got = {r["norm_text"]: list(r["question_ids"]) for r in corpus.question_dedup(spark, sf001).collect()}
    assert got == {k: sorted(v) for k, v in groups.items()}


def test_near_duplicates_of_a_long_page(spark):
    """Made-up pages of 60,000 terms, whose shingles are built in time that grows with their length."""
    import time
    words = [f"w{i}" for i in range(60_000)]
    docs = spark.createDataFrame([("a", " ".join(words)), ("b", " ".join(words[:-1] + ["end"])), ("c", "few words")], "path string, body string")
    began = time.time()
    got = [tuple(r) for r in corpus.near_duplicates(docs).collect()]
    assert got == [("a", "b", 59_995 / 59_997)]
    assert time.time() - began < 60


def test_page_terms_are_counted_without_moving_them(spark, capsys):
    pages = spark.createDataFrame([("p", "x", "b a B"), ("q", None, "..."), ("r", None, None)], "path string, product string, body string")
    found = corpus.co._page_terms(pages, ["path"])
    found.explain()
    assert "Exchange" not in capsys.readouterr().out
    row = found.collect()
    assert [(r.path, r.dl, sorted(r.tfs)) for r in row] == [("p", 3, [1, 2])]


def test_only_terms_that_may_be_asked_for_are_kept(spark):
    """Made-up pages: lengths count every term, but unasked terms take no space."""
    pages = spark.createDataFrame([("a", "p", " ".join(f"w{i}" for i in range(500)) + " pump pump"), ("b", "p", "valve")], "path string, product string, body string")
    asked = spark.createDataFrame([("pump",)], "term string").select(F.xxhash64("term").alias("word"))
    found = {r.path: (r.dl, len(r.words), max(r.tfs, default=0)) for r in corpus.co._page_terms(pages, ["path"], asked).collect()}
    assert found == {"a": (502, 1, 2), "b": (1, 0, 0)}
