"""Branch and bound against scoring every pair."""

import random

from quarry.llm.vector_topk import top_k_products, whole_number_vectors


def brute(rows, k):
    out = []
    for q, a in rows.items():
        best = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in rows.items() if i != q and len(a) == len(b))
        out += [(q, r + 1, i, -s) for r, (s, i) in enumerate(best[:k])]
    return sorted(out)


def test_every_pair_of_small_vectors(spark):
    rng = random.Random(4)
    rows = {i: [rng.randint(-3, 3) / 256 for _ in range(20)] for i in range(90)}
    rows |= {100: [9e4] * 20, 101: [0.0] * 20, 102: [0.5] * 7, 103: [0.25] * 7}
    odd = [(None, [0.5]), (200, None), (201, [None, 1.0]), (202, [float("nan")]), (203, [float("inf")]), (7, rows[7])]
    df = spark.createDataFrame([*rows.items(), *odd], "vec_id long, embedding array<double>")
    v = whole_number_vectors(df)
    want = brute({i: [int(x * 256 // 1) for x in r] for i, r in rows.items()}, 5)
    for block_rows in (16, 4096):
        assert sorted(map(tuple, top_k_products(v, v, 5, block_rows).collect())) == want


def test_no_vectors(spark):
    v = whole_number_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int"))
    assert top_k_products(v, v).collect() == []
