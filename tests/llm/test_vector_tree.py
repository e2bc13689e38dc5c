"""The tree search against comparing every pair; vectors are made up for the test."""

import numpy as np

from quarry.llm.vector_tree import VectorTree, nearest_by_tree, unit_rows


def brute(rows, queries, k):
    found = {}
    for q in queries:
        same = [(i, v) for i, v in rows.items() if i != q and len(v) == len(rows[q])]
        scores = [float(np.dot(rows[q], v) / np.linalg.norm(rows[q]) / np.linalg.norm(v)) for _, v in same]
        found[q] = sorted((-round(s, 12), i) for s, (i, _) in zip(scores, same))[:k]
    return found


def test_recall_and_order(spark):
    rng = np.random.default_rng(5)
    middle = rng.normal(size=(30, 16))
    rows = {i: (middle[i % 30] + 0.4 * rng.normal(size=16)).tolist() for i in range(3000)}
    rows |= {i: rows[0] for i in range(5000, 5400)}
    df = spark.createDataFrame(list(rows.items()), "vec_id long, embedding array<double>")
    got = {}
    for r in nearest_by_tree(df, df.where("vec_id % 20 = 0"), 5, sample_rows=1000, block_rows=300).collect():
        got.setdefault(r.query_id, {})[r.rank] = (-round(r.score, 12), r.vec_id)
    want = brute(rows, got, 5)
    assert set(got) == {i for i in rows if i % 20 == 0} and all(list(sorted(g)) == [1, 2, 3, 4, 5] for g in got.values())
    assert all([g[r] for r in sorted(g)] == sorted(g.values()) for g in got.values())
    assert np.mean([len({i for _, i in got[q].values()} & {i for _, i in want[q]}) / 5 for q in got]) >= 0.9
    assert [i for _, i in sorted(got[5100].values())] == [0, 5000, 5001, 5002, 5003]


def test_odd_rows(spark):
    rows = {1: [1.0, 0.0], 2: [2.0, 0.1], 3: [-1.0, 0.0], 4: [1e100, 1e100], 5: [1.0, 1.0, 1.0], 6: [0.0, 1.0, 0.0]}
    odd = [(7, None), (8, [0.0, 0.0]), (9, [None, 1.0]), (10, [float("nan"), 1.0]), (11, [float("inf"), 1.0]), (None, [1.0, 1.0]),
           (12, []), (1, rows[1])]
    df = spark.createDataFrame([(i, v, 0) for i, v in [*rows.items(), *odd]], "vec_id long, embedding array<double>, rank int")
    got = {(r.query_id, r["rank"]): (-round(r.score, 12), r.vec_id) for r in nearest_by_tree(df, df, 5).collect()}
    assert got == {(q, n): found for q, best in brute(rows, rows, 5).items() for n, found in enumerate(best, 1)}
    assert nearest_by_tree(df.limit(0), df).collect() == nearest_by_tree(df, df.limit(0)).collect() == []


def test_every_leaf_is_visited_once():
    x = unit_rows(np.random.default_rng(1).normal(size=(500, 8)), 8)
    tree = VectorTree(x, 16)
    order = [*tree.best_first(x[0])]
    assert len(order) == len(set(order)) and set(order) >= set(tree.leaves_of(x).tolist())
