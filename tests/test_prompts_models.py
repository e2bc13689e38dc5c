"""Prompts from the manual and exact tests between models, against plain counting; all rows are made up for the test."""

import math
import re
from collections import Counter
from fractions import Fraction

import pytest

from quarry.plans import builds, corpus
from quarry.sources.tables import read_table


@pytest.mark.parametrize("table", [(3, 5, 2, 1), (10, 12, 9, 2), (4, 4, 0, 0), (4, 6, 4, 6), (1, 1, 1, 0), (40, 31, 20, 22), (6, 6, 5, 1)])
def test_exact_test(table):
    n_a, n_b, k_a, k_b = table
    k = k_a + k_b
    chance = {x: Fraction(math.comb(n_a, x) * math.comb(n_b, k - x), math.comb(n_a + n_b, k)) for x in range(max(0, k - n_b), min(n_a, k) + 1)}
    assert builds.fisher_p(*table) == pytest.approx(float(sum(p for p in chance.values() if p <= chance[k_a])), abs=1e-12)
    assert builds.fisher_p(n_b, n_a, k_b, k_a) == pytest.approx(builds.fisher_p(*table))


def test_models_in_pairs(spark, sf0001):
    found = builds.model_success_test(spark, sf0001).collect()
    runs = [r for r in read_table(spark, sf0001, "runs").collect() if r.ran is not None]
    n = Counter((r.framework.strip().lower(), r.model) for r in runs)
    k = Counter((r.framework.strip().lower(), r.model) for r in runs if r.ran and r.hand_fixed is False)
    want = {(f, a, b): (n[f, a], n[f, b], k[f, a], k[f, b]) for f, a in n for g, b in n if f == g and a < b}
    assert {(r.framework, r.model_a, r.model_b): (r.n_a, r.n_b, r.k_a, r.k_b) for r in found} == want
    assert all(0 <= r.p_value <= 1 for r in found)


def test_prompts(spark, sf0001):
    passages = {(r.path, r.chunk_no): r.text for r in corpus.corpus_chunk(spark, sf0001).collect()}
    product = {r.path: r.product for r in corpus.pages(spark, sf0001).collect()}
    terms = lambda t: re.findall("[a-z0-9_]+", (t or "").replace("\u0130", "i\u0307").lower())
    tf = {p: Counter(terms(t)) for p, t in passages.items()}
    df, length = Counter(w for c in tf.values() for w in c), {p: sum(c.values()) for p, c in tf.items()}
    mean = sum(length.values()) / len(tf)
    questions = {r.question_id: r for r in read_table(spark, sf0001, "questions").collect()}
    found = {r.question_id: r for r in corpus.question_prompts(spark, sf0001).collect()}
    assert found.keys() == questions.keys()
    for q in sorted(questions)[:40]:
        asked, scores = questions[q], {}
        for p, c in tf.items():
            if asked.product in (None, product[p[0]]):
                scores[p] = sum(math.log(1 + (len(tf) - df[w] + .5) / (df[w] + .5)) * c[w] * 2.2 / (c[w] + 1.2 * (.25 + .75 * length[p] / mean))
                                for w in set(terms(asked.text)) if w in c)
        best = sorted((p for p in scores if scores[p] > 0), key=lambda p: (-round(scores[p], 6), p))[:5]
        assert found[q].n_passages == len(best) and found[q].sources == [p[0] for p in best]
        assert found[q].prompt == "\n\n".join([*(passages[p] for p in best), asked.text])
