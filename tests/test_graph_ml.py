"""Iterative graph jobs against direct power iterations, and the quality
bounds of the model jobs."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators.itemsets import frequent_itemsets
from quarry.plans import ml
from quarry.sources.tables import read_table
from tests.helpers import table_dir


def test_embedding_statistics(spark, sf001):
    e = read_table(spark, sf001, "embeddings").toPandas()
    vecs = [np.array(v, dtype=float) for v in e.embedding if v is not None]
    common = Counter(len(v) for v in vecs).most_common(1)[0][0]
    x = np.vstack([v for v in vecs if len(v) == common and not np.isnan(v).any() and np.linalg.norm(v) > 0])
    ev = np.sort(np.linalg.eigvalsh(np.cov(x, rowvar=False)))[::-1]
    got = ml.embedding_pca(spark, sf001).orderBy("component").collect()
    for k, r in enumerate(got):
        assert abs(r["variance"] - ev[k]) < 1e-9 * ev[0]
        assert abs(r["ratio"] - ev[k] / ev.sum()) < 1e-9
    var = {r["dim"]: r["var"] for r in ml.embedding_variance_select(spark, sf001).collect()}
    want = {d: v for d, v in enumerate(x.var(axis=0, ddof=1)) if v >= 0.01}
    assert set(var) == set(want) and all(abs(var[d] - want[d]) < 1e-9 for d in want)


def test_chi_square_statistic(spark, sf001):
    lab = read_table(spark, sf001, "labels").join(read_table(spark, sf001, "documents"), "doc_id") \
        .where(F.col("lang").isNotNull() & F.col("quality").isNotNull()).select("lang", "quality").toPandas()
    tab = lab.groupby(["lang", "quality"]).size().unstack(fill_value=0).to_numpy()
    exp = tab.sum(1, keepdims=True) * tab.sum(0, keepdims=True) / tab.sum()
    stat = ((tab - exp) ** 2 / exp).sum()
    r = ml.doc_lang_quality_chi_square(spark, sf001).first()
    assert abs(r["statistic"] - stat) < 1e-9 * stat and r["dof"] == (tab.shape[0] - 1) * (tab.shape[1] - 1)
    assert 0 <= r["p_value"] <= 1


def test_frequent_itemsets(spark, sf001):
    t = read_table(spark, sf001, "text_lines").dropDuplicates(["file_path", "line_no"]).toPandas()
    import re
    tx = [set(re.findall(r"[a-z0-9_]+", v.lower())) for v in t.value]
    got = {tuple(r["items"]): r["freq"] for r in ml.line_word_itemsets(spark, sf001).collect()}
    singles = Counter(w for s in tx for w in s)
    want = {(w,): c for w, c in singles.items() if c >= 0.02 * len(tx)}
    assert {k: v for k, v in got.items() if len(k) == 1} == want
    for items, f in got.items():
        assert f == sum(1 for s in tx if set(items) <= s)


def test_model_quality_bounds(spark, sf001):
    d = ml.predict_run_duration(spark, sf001).toPandas()
    runs = read_table(spark, sf001, "runs").where("finished_at IS NOT NULL").toPandas()
    runs["dur"] = (runs.finished_at - runs.started_at).dt.total_seconds()
    mu = runs[runs.started_at < "2026-03-22"].dur.mean()
    assert ((d.duration_s - d.predicted_s) ** 2).mean() ** .5 <= 1.05 * ((d.duration_s - mu) ** 2).mean() ** .5
    assert (d.predicted_s >= 0).all()
    m = ml.run_success_metrics(spark, sf001).first()
    assert m["auc"] >= 0.70 and m["tp"] + m["fp"] + m["tn"] + m["fn"] == m["n"]
    c = ml.doc_quality_classifier(spark, sf001).toPandas()
    lab = read_table(spark, sf001, "labels").where("quality IS NOT NULL").toPandas()
    share = lab[lab.doc_id % 5 != 0].quality.mean()

    def ll(p):
        p = np.clip(p, 1e-12, 1 - 1e-12)
        return -(c.quality * np.log(p) + (1 - c.quality) * np.log(1 - p)).mean()
    assert ll(c.p_quality.to_numpy()) <= ll(np.full(len(c), share))
    r = ml.question_page_recommend(spark, sf001).toPandas()
    assert r.predicted.notna().all()


def test_itemsets_are_counted_as_by_hand(spark):
    """Sets of up to four items, with empty and null rows, against trying out every set."""
    rng = random.Random(5)
    rows = [sorted(rng.sample("abcdefgh", rng.randint(0, 6))) for _ in range(300)] + [list("abcd")] * 60 + [None, []]
    got = frequent_itemsets(spark.createDataFrame([(r,) for r in rows], "items array<string>").repartition(3), 0.15).collect()
    want = {}
    for size in range(1, 9):
        for s in combinations("abcdefgh", size):
            n = sum(set(s) <= set(r or []) for r in rows)
            if n >= 0.15 * len(rows):
                want[s] = n
    assert max(map(len, want)) >= 4
    assert {tuple(r["items"]): r["freq"] for r in got} == want and len(got) == len(want)
    assert frequent_itemsets(spark.createDataFrame([], "items array<string>"), 0.15).collect() == []


def test_grades_of_questions_with_large_ids(spark):
    rows = [(q * 3_000_000_000, f"p{p}", (q + p) % 4, "j") for q in range(12) for p in range(12)]
    found = ml.question_page_recommend(spark, table_dir(spark, {"judgments": (rows, "question_id long, path string, relevance int, judge string")}))
    got = {(r.question_id, r.path): r.grade for r in found.collect()}
    assert got and all((q // 3_000_000_000 + int(p[1:])) % 4 == grade for (q, p), grade in got.items())
