"""Nearest neighbours by cosine, against a direct computation; all vectors are made up for the test."""

import math

import numpy as np
import pytest

from quarry.plans import corpus
from tests.helpers import table_dir

SCHEMA = "vec_id long, embedding array<float>, label int"


def expected(rows, k=5):
    usable = {i: np.array(v, float) for i, v in rows}
    cosine = lambda a, b: float((a * b).sum() / (math.sqrt((a * a).sum()) * math.sqrt((b * b).sum())))
    found = {}
    for i, a in usable.items():
        best = sorted((-cosine(a, b), j) for j, b in usable.items() if j != i)[:k]
        found |= {(i, rank): (j, pytest.approx(-c)) for rank, (c, j) in enumerate(best, 1)}
    return found


def made_vectors(n=300):
    """Random vectors, a fifth of which are equal."""
    v = np.random.default_rng(7).normal(size=(n, 8)).astype("float32")
    v[::5] = v[0]
    return [(i, row.tolist()) for i, row in enumerate(v)]


@pytest.mark.parametrize("block_rows", [1000, 70, 4])
def test_neighbours_across_blocks(spark, block_rows):
    rows = made_vectors(300 if block_rows > 4 else 30)
    base = table_dir(spark, {"embeddings": ([(i, v, 0) for i, v in rows], SCHEMA)})
    vectors = corpus.usable_vectors(spark.read.parquet(f"{base}/embeddings.parquet"))
    got = corpus.nearest_neighbours(vectors, 5, block_rows).collect()
    assert {(r.vec_id, r["rank"]): (r.neighbor_id, r.cosine) for r in got} == expected(rows)


def test_vectors_that_cannot_be_compared(spark):
    rows = [(1, [1.0, 0.0]), (2, [1.0, 1.0]), (3, [0.0, 2.0])]
    odd = [(4, None), (5, [0.0, 0.0]), (6, [float("nan"), 1.0]), (7, [None, 1.0]), (8, [1.0])]
    base = table_dir(spark, {"embeddings": ([(i, v, 0) for i, v in rows + odd], SCHEMA)})
    got = corpus.vector_search(spark, base).collect()
    assert {(r.vec_id, r["rank"]): (r.neighbor_id, r.cosine) for r in got} == expected(rows)
    nothing = table_dir(spark, {"embeddings": ([], SCHEMA)})
    assert corpus.vector_search(spark, nothing).collect() == []


def test_value_reached_by_the_best():
    sims = np.random.default_rng(3).normal(size=(50, 333))
    low = corpus._reached(sims.copy(), 5)
    best = np.sort(sims, axis=1)[:, ::-1]
    assert (low <= best[:, 4]).all() and (low > best[:, 20]).all()  # few others are looked at
    sims[:, 7] = np.nan  # counts as one of the best, as in a full sort
    assert (corpus._reached(sims, 5) == np.sort(sims, axis=1)[:, -5]).all()
    assert (corpus._reached(sims[:, :5], 5) == sims[:, :5].min(axis=1)).all()


def test_each_vector_is_sent_once_for_every_block(spark):
    base = table_dir(spark, {"embeddings": ([(i, v, 0) for i, v in made_vectors()], SCHEMA)})
    vectors = corpus.usable_vectors(spark.read.parquet(f"{base}/embeddings.parquet"))
    plan = corpus.nearest_neighbours(vectors, 5, 100)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Generate") == 1 and "Union" not in plan
