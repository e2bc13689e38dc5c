"""The stages on a small corpus made up for the test."""

import random

import corpus_pipeline
from tests.helpers import table_dir


def test_each_decision_takes_effect(spark):
    rng = random.Random(5)
    vocabulary = [f"word{i}" for i in range(900)]
    words = lambda n: " ".join(rng.choices(vocabulary, k=n))
    docs, labels = [], []
    for i in range(240):
        toxic = i % 4 == 0
        docs.append((i, words(120) + (" blorgo snarfel " + words(9)) * toxic, "en", "s", 1))
        labels.append((i, int(i % 8 != 1), int(toxic)))
    passage, item = words(90), words(14)
    docs += [(1000, docs[1][1] + " more", "en", "s", 1), (1001, docs[1][1], None, None, None),
             (1002, words(50) + passage + words(50), "en", "s", 1), (1003, words(70) + passage + words(60), "en", "s", 1),
             (1004, words(30) + " " + item + " " + words(30), "en", "s", 1), (1005, None, "en", "s", 1), (1006, "", "en", "s", 1)]
    base = table_dir(spark, {"documents": (docs, "doc_id long, text string, lang string, source string, n_chars long"),
                             "labels": (labels, "doc_id long, quality int, toxic int"),
                             "benchmark": ([(7, item)], "item_id long, text string")})
    kept, rows = {}, spark.read.parquet(f"{base}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        rows = stage(spark, rows, base)
        assert rows.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept[name] = {r.doc_id: r.text for r in rows.collect()}
    clean = {d[0] for d in docs if not (d[0] < 240 and d[0] % 4 == 0)}
    assert set(kept["toxicity"]) == clean
    assert set(kept["near-copies"]) == clean - {1000, 1001}
    assert all(passage[5:-5] in kept["near-copies"][i] and passage[5:-5] not in kept["repeated passages"][i] for i in (1002, 1003))
    assert item in kept["repeated passages"][1004] and item not in kept["benchmark passages"][1004]
    assert kept["benchmark passages"][5] == docs[5][1] and kept["benchmark passages"][1005] is None
    done = corpus_pipeline.run(spark, base).collect()
    assert {r.doc_id for r in done} == set(kept["benchmark passages"]) and all(r.lossless for r in done)


def test_passages_of_short_words(spark):
    """Passages of 51 words go and those of 50 stay, though both are far shorter than 400 bytes."""
    rng = random.Random(8)
    words = lambda n: " ".join("".join(rng.choices("abcdefghij", k=4)) for _ in range(n))
    long, short, copy = words(51), words(50), words(60)
    rows = [f"{words(40)} {p} {words(30)}" for p in (long, short) for _ in range(3)] + [f"{long}\n", copy, copy, words(50), "", None]
    frame = spark.createDataFrame([*enumerate(rows)], "doc_id long, text string").repartition(3)
    left = {r.doc_id: r.text for r in corpus_pipeline.cut_repeats(spark, frame, "").collect()}
    assert left == {i: t and t.replace(long, "").replace(copy, "") for i, t in enumerate(rows)}


def test_columns_of_any_name_stay(spark):
    names = ["k1", "k2", "spans", "leak", "toxicity", "score", "doc"]
    passage = " ".join(f"w{i}" for i in range(60))
    rows = [(i, f"start{i} {passage} end{i}", *(f"{n}{i}" for n in names)) for i in range(3)]
    base = table_dir(spark, {"documents": (rows, "doc_id long, text string, " + ", ".join(f"{n} string" for n in names)),
                             "labels": ([(0, 1, 0)], "doc_id long, quality int, toxic int"),
                             "benchmark": ([(1, "start1 end1")], "item_id long, text string")})
    docs = spark.read.parquet(f"{base}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        if name != "near-copies":
            docs = stage(spark, docs, base)
    got = {r.doc_id: tuple(r)[2:] for r in docs.collect()}
    assert docs.columns == ["doc_id", "text", *names] and got == {r[0]: r[2:] for r in rows}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs.limit(0), base).collect() == []
