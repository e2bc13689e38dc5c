"""Near-copy groups against comparing all pairs; the texts are made up for the test."""

import random
import re

from quarry.llm.near_copies import in_first_shared_band, near_copy_groups, without_near_copies


def brute(docs, size, percent):
    sets = {}
    for i, t in docs:
        w = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in t or ""))
        sets[i] = {tuple(w[k:k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: (len(s), find(i)) for i, s in sets.items()}


def test_groups_and_survivors(spark):
    rng = random.Random(8)
    vocabulary = [f"w{i}" for i in range(400)]
    docs = []
    for length, copies, edits in ((200, 60, 5), (60, 25, 2), (1000, 12, 25), (30, 15, 1), (4, 6, 1), (2, 3, 0)):
        base = rng.choices(vocabulary, k=length)
        for _ in range(copies):
            words = list(base)
            for _ in range(rng.randint(0, edits)):
                words[rng.randrange(length)] = rng.choice(vocabulary)
            docs.append(" ".join(words))
    docs += [" ".join(rng.choices(vocabulary, k=80)) for _ in range(60)] + [None, "", "\n", "one", "ONE", "é É", " "]
    docs = [*enumerate(rng.sample(docs, len(docs)))]
    frame = spark.createDataFrame([(i, t, 3) for i, t in docs], "doc_id long, text string, root int")
    want = brute(docs, 3, 85)
    got = near_copy_groups(frame, 3, 85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == want
    assert sorted(r.doc_id for r in got if r.stays) == sorted({c for _, c in want.values()})


def test_repeated_rows_and_no_rows(spark):
    text = "the same few words again and again " * 3
    frame = spark.createDataFrame([(1, text), (1, text), (None, text), (None, None), (None, None)], "doc_id long, text string")
    assert sorted(map(str, (r.doc_id for r in without_near_copies(frame).collect()))) == ["1", "None"]
    assert without_near_copies(frame.limit(0)).collect() == []


def test_two_texts_meet_in_one_band(spark):
    bands = spark.createDataFrame([([9, 1, 2, 3], [8, 1, 5, 3])], "bands_a array<long>, bands_b array<long>").selectExpr("*", "explode(array(1, 3)) as band")
    assert [r.band for r in bands.where(in_first_shared_band()).collect()] == [1]
