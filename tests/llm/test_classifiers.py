"""Held-out accuracy of the toxicity chain and the quality model on texts made up for the test."""

import random

import numpy as np

from quarry.llm import quality, toxicity


def corpus(n=700, seed=3):
    rng = random.Random(seed)
    plain = [f"word{i}" for i in range(300)]
    docs, labels = [], []
    for i in range(n):
        words = rng.choices(plain, k=rng.randint(20, 400))
        junk, toxic = i % 5 == 0, i % 5 == 1
        if junk:
            words = [w.upper() + "!!" for w in words]
        if toxic:
            for _ in range(3):
                words.insert(rng.randrange(len(words)), rng.choice(["blorgo", "blorgissimo", "snarfel"]))
        docs.append((i, " ".join(words), "clash"))
        labels.append((i, int(not junk), int(toxic)))
    return docs, labels


def test_held_out_texts(spark):
    docs, labels = corpus()
    frame = spark.createDataFrame(docs, "doc_id long, text string, score string")
    known = spark.createDataFrame([r for r in labels if r[0] < 500] + [labels[0], (None, 1, 1), (3, None, None)],
                                  "doc_id long, quality int, toxic int")
    chain = toxicity.train(frame, toxicity.junk_and_toxic(known), ["junk", "toxic"])
    new = frame.where("doc_id >= 500")
    got = {r.doc_id: r.toxicity.toxic >= 0.5 for r in toxicity.category_probabilities(new, chain).collect()}
    assert np.mean([got[i] == bool(t) for i, _, t in labels[500:]]) > 0.97
    assert chain.models[1].earlier.shape == (1,)
    model = quality.train(frame, known)
    got = {r.doc_id: r.score >= 0.7 for r in quality.quality_scores(new, model).collect()}
    assert np.mean([got[i] == bool(q) for i, q, _ in labels[500:]]) > 0.97


def test_pairs_are_summed_in_linear_time():
    rng = np.random.default_rng(1)
    model = quality.FactorisationMachine(0.1, rng.normal(size=quality.SLOTS).astype("f4") / 9,
                                         rng.normal(size=(quality.SLOTS, 4)).astype("f4") / 9)
    slots = quality.features("A few words, and a few more 12.")
    x = quality.weights_of(slots)
    z = 0.1 + model.linear[slots] @ x + sum(model.factors[slots[i]] @ model.factors[slots[j]] * x[i] * x[j]
                                            for i in range(len(slots)) for j in range(i))
    assert abs(model.score(slots) - 1 / (1 + np.exp(-z))) < 1e-5


def test_no_labels_and_odd_texts(spark):
    frame = spark.createDataFrame([(1, None), (None, ""), (2, "x" * 300_000), (2, "\n\n")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    chain = toxicity.train(frame, toxicity.junk_and_toxic(none), ["junk", "toxic"])
    assert {round(r.toxicity.toxic, 6) for r in toxicity.category_probabilities(frame, chain).collect()} == {0.5}
    scores = [r.score for r in quality.quality_scores(frame, quality.train(frame, none)).collect()]
    assert len(scores) == 4 and all(0 <= s <= 1 for s in scores)
    assert quality.quality_scores(frame.limit(0), quality.train(frame, none)).collect() == []


def test_workers_let_go_of_the_words_they_scored(spark):
    """Words are made up for the test."""
    def held(batches):
        for batch in batches:
            yield batch.assign(id=len(toxicity._words) + len(toxicity._beginnings))

    docs = spark.range(400).repartition(4).selectExpr("concat('word', id, ' other', id) text")
    toxicity.ship_package(spark)
    chain = toxicity.fit_chain([], np.zeros((0, 1)), ["toxic"])
    assert toxicity.category_probabilities(docs, chain).where("toxicity.toxic >= 0").count() == 400
    assert [r.id for r in spark.range(8).repartition(8).mapInPandas(held, "id long").distinct().collect()] == [0]
